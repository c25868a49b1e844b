"""Removal of benchmark passages from training text.

Every window of 13 consecutive words of a benchmark item (or the whole item
when it is shorter) goes into a hash set that is broadcast; documents are
scanned for windows in the set and hits are confirmed word by word.  The
benchmark is broadcast in blocks of bounded size.  Of a benchmark with several,
each is scanned for and the findings are stored before the next is read, so
neither the driver nor a worker ever holds more than one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import PLAIN, documents, map_batches, plain_words, stored
from shopflow.sources.tables import read_table

WINDOW = 13
#: Benchmark text per broadcast block, in bytes.
BLOCK_BYTES = 8 << 20

FOUND = "n_words bigint, n_hit bigint, hits binary, items array<string>"


class WindowIndex:
    """Windows of a block of benchmark items, looked up by hash and then word by word."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW) -> None:
        self.words: dict[bytes, int] = {}
        self.items: dict[int, dict[bytes, set[str]]] = {}
        for item_id, text in items:
            ids = np.array([self.words.setdefault(w, len(self.words)) for w in plain_words(text)], np.int64)
            size = min(window, len(ids))
            for start in range(len(ids) - size + 1 if size else 0):
                self.items.setdefault(size, {}).setdefault(ids[start:start + size].tobytes(), set()).add(item_id)
        self.factors = np.random.default_rng(7).integers(1, 1 << 62, window, np.int64) | 1
        self.hashes = {size: np.unique([(np.frombuffer(key, np.int64) * self.factors[:size]).sum() for key in found])
                       for size, found in self.items.items()}

    def find(self, ids: np.ndarray):
        """Yield (position, length, item ids) of each window in a row of word numbers (-1: not in any item)."""
        known = np.concatenate([[0], np.cumsum(ids >= 0)])
        for size, hashes in self.hashes.items():
            if len(ids) < size:
                continue
            at = np.flatnonzero(known[size:] - known[:-size] == size)
            mixed = np.zeros(len(at), np.int64)
            for j in range(size):
                mixed += ids[at + j] * self.factors[j]
            slot = np.minimum(np.searchsorted(hashes, mixed), len(hashes) - 1)
            for p in at[hashes[slot] == mixed].tolist():
                if items := self.items[size].get(ids[p:p + size].tobytes()):
                    yield p, size, items


def _item_blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark in blocks of about ``block_bytes`` of text, each collected when it is asked for."""
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = total // block_bytes + 1
    part = F.pmod(F.xxhash64("id", "text"), F.lit(count))
    for k in range(count):
        yield [(r["id"], r["text"]) for r in items.where(part == k).collect()]


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: its id, text, word count, hit words and the benchmark items found in it.

    ``hits`` holds one byte per word, 1 inside an occurring window (null without
    a hit).  Null texts have no words; items without words match nothing; a
    null item id counts as empty text.  Repeated documents get a row each, and
    repeated items count once.
    """
    items = benchmark.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("id"),
                             F.col(item_text_col).alias("text")).where("text is not null")
    id_type = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("bigint").alias("n_words"),
                        F.lit(0).cast("bigint").alias("n_hit"), F.lit(None).cast("binary").alias("hits"), F.array().cast("array<string>").alias("items"))
    shared = None
    for block in _item_blocks(items, block_bytes):
        if shared is not None:
            found = stored(found)
            shared.unpersist()
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def make(shared=shared):
            index = WindowIndex(shared.value, window)
            number = index.words.get

            def work(batch: pa.RecordBatch) -> dict:
                texts = batch.column("text").to_pylist()
                counts, rows = [], []
                for text in texts:
                    words = plain_words(text)
                    counts.append(len(words))
                    rows.extend([number(w, -1) for w in words])
                    rows.append(-1)
                starts = np.concatenate([[0], np.cumsum(np.array(counts, np.int64) + 1)])
                hits, names = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
                marks: dict[int, np.ndarray] = {}
                for p, size, items in index.find(np.array(rows, np.int64)):
                    k = int(np.searchsorted(starts, p, side="right")) - 1
                    if k not in marks:
                        marks[k] = np.frombuffer(hits[k], np.uint8).copy() if hits[k] else np.zeros(counts[k], np.uint8)
                    marks[k][p - starts[k]:p - starts[k] + size] = 1
                    names[k] = sorted(items.union(names[k]))
                for k, mark in marks.items():
                    hits[k] = mark.tobytes()
                return {"id": batch.column("id"), "text": batch.column("text"), "n_words": pa.array(counts, pa.int64()),
                        "n_hit": pa.array([sum(x) if x else 0 for x in hits], pa.int64()),
                        "hits": pa.array(hits, pa.binary()), "items": pa.array(names, pa.list_(pa.string()))}

            return work

        found = map_batches(found, f"id {id_type}, text string, {FOUND}", make)
    return found


def without_hits(text: str, hits: bytes) -> str:
    """The text without its hit words and what stands between two of them."""
    raw, kept, end, inside = text.encode(), [], 0, False
    for word, hit in zip(re.finditer(rb"[^ ]+", raw.translate(PLAIN)), hits):
        if hit and not inside:
            kept.append(raw[end:word.start()])
        if hit:
            end = word.end()
        inside = bool(hit)
    return b"".join([*kept, raw[end:]]).decode()


def strip_passages(found: DataFrame) -> DataFrame:
    """Documents of :func:`find_contamination` with the benchmark passages cut out of their texts."""
    id_type = found.schema["id"].dataType.simpleString()

    def make():
        def work(batch: pa.RecordBatch) -> dict:
            pairs = zip(batch.column("text").to_pylist(), batch.column("hits").to_pylist())
            texts = [without_hits(text, hits) if hits else text for text, hits in pairs]
            return {"id": batch.column("id"), "text": pa.array(texts, pa.string())}

        return work

    return map_batches(found.select("id", "text", "hits"), f"id {id_type}, text string", make)


def is_contaminated() -> Column:
    """True when hit words are at least a twentieth of a document's words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Hit words and benchmark items found in every document."""
    found = find_contamination(documents(spark, base), read_table(spark, base, "benchmark"))
    names = F.array_join(F.array_sort("items"), ",")
    return (found.select(F.col("id").alias("doc_id"), "n_words", "n_hit",
                         F.size("items").cast("bigint").alias("n_items"), F.sha2(names, 256).alias("items_sha256"))
            .withColumn("contaminated", is_contaminated()))
