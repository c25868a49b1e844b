"""Toxic passages by maximum-scoring segments.

Words get log-odds of toxic against other labelled texts, shrunk by a
Dirichlet prior of the overall word rates.  One linear scan over a text finds
every maximal segment of positive total score; the best segment is compared
with the extreme-value distribution that chance alone would give in a text of
that length, and a logistic fit on labelled texts turns this into a score.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import documents, fit_logistic, fold_of, labelled_sample, labelled_texts, map_batches
from shopflow.session import checkpoint
from shopflow.sources.tables import read_table

#: Labelled texts used for training, at most.
MAX_LABELLED = 20_000
#: Words and stems with a weight of their own, at most; the least certain ones are left out.
MAX_WEIGHTS = 50_000
#: Words without a weight of their own take the weight of all words with the same first letters.
STEM = 6
#: Characters of a text that are split into words at a time.
PIECE = 1 << 20
#: Subtracted from each word's log-odds, so that ordinary text scores below zero.
DRIFT = 0.05


class _Letters(dict):
    """Characters for ``str.translate``: all but letters, marks and digits become spaces."""

    def __missing__(self, code: int) -> int:
        self[code] = code if unicodedata.category(chr(code))[0] in "LMN" else 32
        return self[code]


_LETTERS = _Letters()
_BLANK = re.compile(r"\s")
#: Runs in scripts written without spaces: Chinese and Japanese (group 1), and those of South-East Asia.
_UNSPACED = re.compile("([\u3005-\u3007\u3040-\u312f\u31a0-\u31bf\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
                       "\uff66-\uff9f\U0001b000-\U0001b16f\U00020000-\U0003ffff]+)"
                       "|[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\u1b00-\u1b7f\ua980-\ua9ff\uaa60-\uaadf]+")


def _grams(run: re.Match) -> str:
    """All strings of two characters of a Chinese or Japanese run, of four in other scripts."""
    text, n = run[0], 2 if run[1] else 4
    return f" {' '.join(text[k:k + n] for k in range(max(1, len(text) - n + 1)))} "


def scored_words(text: str | None) -> list[str]:
    """A text's whole words, lower-cased; where a script has no spaces, overlapping short strings stand for them."""
    plain = (text or "").lower().translate(_LETTERS)
    return (plain if plain.isascii() else _UNSPACED.sub(_grams, plain)).split()


def word_runs(text: str | None) -> Iterator[list[str]]:
    """The text's scored words in runs of bounded length.

    Runs end at white space, or within a stretch of ``PIECE`` characters that has none.
    """
    text, start = text or "", 0
    while start < len(text):
        blank = _BLANK.search(text, start + PIECE, start + 2 * PIECE)
        stop = blank.start() if blank else start + 2 * PIECE
        yield scored_words(text[start:stop])
        start = stop


def stem(word: str) -> str:
    """Key of the words that start like ``word``; the space tells it from a word."""
    return word[:STEM] + " "


def _followed(words: list[str], before: list[str]) -> list[str]:
    """What stands before each word, ``before`` the first one; overlapping strings follow the one that ends where they start."""
    both, start = before + words, len(before)
    back = [len(w) if _UNSPACED.fullmatch(w) else 1 for w in words]
    return [both[k - n] if k >= n else "" for k, n in enumerate(back, start)]


def _word_pairs(labelled: DataFrame) -> DataFrame:
    """Distinct (``before``, ``word``, ``label``) of the texts, with each word and its stem.

    Pairs leave the task after every ``PIECE`` characters, also within a text, which bounds its memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                last: list[str] = []
                for words in word_runs(text.as_py()):
                    before = _followed(words, last)
                    pairs = set(zip(before, words))
                    pairs.update(zip(before, map(stem, words)))
                    last = (last + words)[-4:]
                    first, word = zip(*pairs) if pairs else ((), ())
                    yield pa.RecordBatch.from_arrays([pa.array(first, pa.string()), pa.array(word, pa.string()),
                                                      pa.array(np.full(len(word), label, np.int32))], ["before", "word", "label"])

    return labelled.select("text", "label").mapInArrow(run, "before string, word string, label int").distinct()


def word_weights(labelled: DataFrame, prior_share: float = 0.5, least_z: float = 4.0,
                 least_odds: float = 1.0) -> dict[str, float]:
    """Log-odds of the words that differ between toxic and other texts beyond chance.

    A word counts once for each word that it follows, so a passage copied into
    many texts counts once.  Stems are weighed like words, and a word whose own
    counts speak less strongly than its stem's keeps its own log-odds.  The prior holds the overall word rates and weighs
    ``prior_share`` of the toxic words.
    """
    counts = checkpoint(_word_pairs(labelled).groupBy("word").agg(F.sum(1 - F.col("label")).alias("clean"), F.sum("label").alias("toxic"))
                        .where("clean + toxic > 1"))
    is_stem = F.col("word").endswith(" ")
    totals = counts.where(~is_stem).agg(F.sum("clean"), F.sum("toxic")).first()
    clean, toxic = (float(n or 0) for n in totals)
    if not clean or not toxic:
        return {}
    prior = prior_share * toxic * (F.col("clean") + F.col("toxic")) / (clean + toxic)
    odds = (F.log((F.col("toxic") + prior) / (toxic * (1 + prior_share)))
            - F.log((F.col("clean") + prior) / (clean + toxic * prior_share)))
    z = odds / F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    scored = counts.select("word", odds.alias("odds"), F.abs(z).alias("z"))
    sure = scored.where((F.col("z") >= least_z) & (F.abs("odds") >= least_odds))
    stems = sure.where(is_stem).select(F.col("word").alias("stem"), F.col("odds").alias("stem_odds"))
    own = (scored.where(~is_stem).withColumn("stem", F.concat(F.substring("word", 1, STEM), F.lit(" ")))
           .join(stems, "stem").where("odds * sign(stem_odds) < abs(stem_odds)").select("word", "odds", "z"))
    best = [r for rows in (own, sure) for r in rows.orderBy(F.desc("z"), "word").limit(MAX_WEIGHTS).collect()]
    return {r["word"]: r["odds"] for r in best}


def maximal_segments(positions: list[int], scores: list[float], drift: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score) of a text in linear time.

    ``positions`` are the words with a score of their own; every other word
    scores ``-drift``.  A segment is maximal when no longer one around it scores
    higher and none inside scores the same or more.
    """
    found: list[list] = []  # start, end, total before the start, total at the end
    total, last = 0.0, -1
    for p, score in zip(positions, scores):
        total -= drift * (p - last - 1)
        last = p
        if score <= 0:
            total += score
            continue
        segment = [p, p + 1, total, total + score]
        total += score
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= segment[2]:
                j -= 1
            if j < 0 or found[j][3] >= segment[3]:
                break
            segment = [found[j][0], segment[1], found[j][2], segment[3]]
            del found[j:]
        found.append(segment)
    return [(start, end, high - low) for start, end, low, high in found]


class SegmentScorer:
    """Finds toxic passages of a text with given word weights."""

    def __init__(self, weights: dict[str, float], drift: float = DRIFT) -> None:
        self.weights, self.drift = weights, drift

    def _weighted(self, words: list[str]) -> list[tuple[int, float]]:
        """Places of the words that have a weight, with it."""
        get = self.weights.get
        return [(p, w) for p, word in enumerate(words) if (w := get(word, get(stem(word)))) is not None]

    def segments(self, words: list[str]) -> list[tuple[int, int, float]]:
        """Maximal segments (start, end, score) of a text's words."""
        found = self._weighted(words)
        return maximal_segments([p for p, _ in found], [w - self.drift for _, w in found], self.drift)

    def features(self, text: str | None) -> tuple[float, float, float]:
        """Score of the best segment, log of the number of words, and total score of all segments.

        By chance alone the best of n words' segments grows with log n, so the
        first two are what the extreme-value distribution compares.
        """
        count, places, weights = 0, [], []
        for words in word_runs(text):
            for place, weight in self._weighted(words):
                places.append(count + place)
                weights.append(weight - self.drift)
            count += len(words)
        scores = [score for _, _, score in maximal_segments(places, weights, self.drift)]
        return max(scores, default=0.0), float(np.log(count + 1)), float(np.log1p(sum(scores)))


def _features(texts: DataFrame, scorer: SegmentScorer, keep: str) -> DataFrame:
    """Segment features of each text beside the column named in ``keep`` (its name and type)."""
    shared = texts.sparkSession.sparkContext.broadcast((scorer.weights, scorer.drift))
    name = keep.split()[0]

    def make():
        features = SegmentScorer(*shared.value).features

        def work(batch: pa.RecordBatch) -> dict:
            rows = np.array([features(t) for t in batch.column("text").to_pylist()], float).reshape(-1, 3)
            return {name: batch.column(name), **{f"x{j}": pa.array(rows[:, j]) for j in range(3)}}

        return work

    return map_batches(texts, f"{keep}, x0 double, x1 double, x2 double", make)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_labelled: int = MAX_LABELLED) -> tuple[SegmentScorer, np.ndarray]:
    """Learn word weights and the calibration from at most ``max_labelled`` labelled texts.

    Without labelled texts of both classes every text gets a score of zero.
    """
    labelled = labelled_texts(docs, labelled_sample(labels, label_col, max_labelled, id_col), id_col, text_col)
    weights = word_weights(labelled)
    scorer = SegmentScorer(weights)
    rows = np.array([tuple(r) for r in _features(labelled, scorer, "label int").collect()], float).reshape(-1, 4)
    if not weights or len(set(rows[:, 0])) < 2:
        return scorer, np.array([0.0, 0.0, 0.0, -50.0])
    return scorer, fit_logistic(rows[:, 1:], rows[:, 0])


def score_toxicity(docs: DataFrame, model: tuple[SegmentScorer, np.ndarray], id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """A toxicity ``score`` from 0 to 1 for each text; null and empty texts have no toxic passage."""
    scorer, beta = model
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = _features(texts, scorer, f"id {docs.schema[id_col].dataType.simpleString()}")
    odds = sum((F.col(f"x{j}") * float(beta[j]) for j in range(3)), F.lit(float(beta[3])))
    return found.select("id", (1 / (1 + F.exp(-odds))).alias("score"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is never learned from."""
    docs = documents(spark, base)
    learned = read_table(spark, base, "labels").where(fold_of(5) != 0)
    scores = score_toxicity(docs, fit_toxicity(docs, learned)).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", (fold_of(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
