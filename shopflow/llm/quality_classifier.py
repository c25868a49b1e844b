"""Text quality by regularised quadratic discriminant analysis.

Each text becomes a vector of transformed statistics.  Both classes get their
own mean and covariance, summed over the labelled texts on the executors and
shrunk towards a common diagonal; the score compares the two log-densities,
which need one triangular product each with factors computed once.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import documents, fold_of, labelled_sample, labelled_texts, map_batches, text_bytes
from shopflow.sources.tables import read_table

#: Labelled texts used for training, at most.
MAX_LABELLED = 20_000

#: Character classes whose shares are statistics: a-z, A-Z, 0-9, non-ASCII, blanks, sentence marks, other.
_CLASS = np.full(256, 6, np.uint8)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 0, 1, 2, 3
_CLASS[[9, 10, 11, 12, 13, 32]] = 4
_CLASS[[ord(c) for c in ".,;:?'\"-"]] = 5

FEATURES = 12


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text; null and empty texts are alike."""
    flat, edges = text_bytes(column)
    sizes = np.diff(edges)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    shares = np.bincount(rows * 7 + _CLASS[flat], minlength=7 * len(sizes)).reshape(-1, 7) + 0.5
    shares = np.log(shares / shares.sum(axis=1, keepdims=True))
    other = []
    for raw in (text or "" for text in column.to_pylist()):
        data = raw.encode()
        words, lines = data.split(), data.split(b"\n")
        n = len(words) + 1.0
        packed = len(zlib.compress(data, 1)) / (len(data) + 20.0)
        other.append((np.log(n), np.log(len(data) / n + 1), np.log((len(set(words)) + 1) / n),
                      np.log((len(set(lines)) + 1) / (len(lines) + 1)), np.log(packed)))
    return np.column_stack([shares, np.array(other, float).reshape(-1, 5)])


def class_sums(labelled: DataFrame) -> dict[int, np.ndarray]:
    """For each label the sum of z'z over its texts, where z is (1, statistics)."""
    size = FEATURES + 1

    def make():
        def work(batch: pa.RecordBatch) -> dict:
            z = np.column_stack([np.ones(batch.num_rows), text_statistics(batch.column("text"))])
            y = batch.column("label").to_numpy(zero_copy_only=False)
            total = np.concatenate([(z[y == k].T @ z[y == k]).ravel() for k in (0, 1)])
            return {"label": pa.array(np.repeat([0, 1], size * size).astype(np.int32)),
                    "cell": pa.array(np.tile(np.arange(size * size, dtype=np.int32), 2)), "total": pa.array(total)}

        return work

    sums = map_batches(labelled, "label int, cell int, total double", make).groupBy("label", "cell").agg(F.sum("total"))
    found = {0: np.zeros(size * size), 1: np.zeros(size * size)}
    for label, cell, total in sums.collect():
        found[label][cell] = total
    return {label: total.reshape(size, size) for label, total in found.items()}


class Discriminant:
    """Log-density differences of two shrunken Gaussians."""

    def __init__(self, sums: dict[int, np.ndarray], shrink: float = 0.1) -> None:
        counts = np.array([sums[k][0, 0] for k in (0, 1)])
        self.prior = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        pooled = (sums[0] + sums[1])[1:, 1:].diagonal() / max(counts.sum(), 1)
        centre = (sums[0] + sums[1])[0, 1:] / max(counts.sum(), 1)
        spread = np.maximum(pooled - centre ** 2, 1e-3)
        self.parts = []
        for k in (0, 1):
            n = counts[k]
            mean = sums[k][0, 1:] / n if n else centre
            cov = sums[k][1:, 1:] / n - np.outer(mean, mean) if n else np.diag(spread)
            weight = max(shrink, FEATURES / (n + FEATURES))
            cov = (1 - weight) * cov + weight * np.diag((cov.diagonal() + spread) / 2)
            factor = np.linalg.cholesky(cov + 1e-6 * np.eye(FEATURES))
            self.parts.append((mean, np.linalg.inv(factor).T, np.log(factor.diagonal()).sum()))

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log posterior odds of label 1 for rows of statistics."""
        bad, good = (-0.5 * (((x - mean) @ whiten) ** 2).sum(axis=1) - volume for mean, whiten, volume in self.parts)
        return self.prior + good - bad


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_labelled: int = MAX_LABELLED) -> Discriminant:
    """Fit on at most ``max_labelled`` labelled texts; a class without any gets the overall distribution."""
    sample = labelled_sample(labels, label_col, max_labelled, id_col)
    return Discriminant(class_sums(labelled_texts(docs, sample, id_col, text_col)))


def score_quality(docs: DataFrame, model: Discriminant, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability of good quality, ``score``, for every text; null and empty texts score alike."""
    prior, parts = model.prior, model.parts

    def make():
        scorer = Discriminant.__new__(Discriminant)
        scorer.prior, scorer.parts = prior, parts

        def work(batch: pa.RecordBatch) -> dict:
            odds = scorer.log_odds(text_statistics(batch.column("text")))
            return {"id": batch.column("id"), "score": pa.array(1 / (1 + np.exp(-np.clip(odds, -50, 50))))}

        return work

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(texts, f"id {docs.schema[id_col].dataType.simpleString()}, score double", make)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document; a third of the ids is never learned from."""
    docs = documents(spark, base)
    learned = read_table(spark, base, "labels").where(fold_of(3) != 1)
    scores = score_quality(docs, fit_quality(docs, learned)).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", (fold_of(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
