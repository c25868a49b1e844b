"""Removal of repeated phrases, keeping the first occurrence.

Candidate regions (see :mod:`shopflow.llm.passages`) come in shards.  In each,
the phrases that recur are compiled into an Aho-Corasick automaton over word
numbers, which then runs over all regions to locate every occurrence.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import documents, map_batches
from shopflow.llm.passages import Rule, merged, recurring_spans

LENGTH = 20


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.array([xxhash.xxh3_64_intdigest(w) for w in text.encode().split()], np.uint64)


def _place(piece: dict, start: int) -> tuple:
    """Order of occurrences: null ids first, then by id and position."""
    return piece["id"] is not None, piece["id"], piece["mark"], piece["first"] + start


def later_phrases(groups: list[list[dict]], length: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each region the starts of phrases that also start earlier, in another region or in this one."""
    for pieces in groups:
        numbers: dict[int, int] = {}
        rows = [tuple(numbers.setdefault(w, len(numbers) + 1) for w in np.frombuffer(p["symbols"], np.uint64).tolist())
                for p in pieces]
        phrases = Counter(row[k:k + length] for row in rows for k in range(len(row) - length + 1))
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for number, (phrase, count) in enumerate(phrases.items()):
            if count > 1:
                automaton.add_word(phrase, number)
        if not len(automaton):
            continue
        automaton.make_automaton()
        found = [[(number, end + 1 - length) for end, number in automaton.iter(row)] for row in rows]
        first: dict[int, tuple] = {}
        for piece, hits in zip(pieces, found):
            for number, start in hits:
                place = _place(piece, start)
                first[number] = min(first.get(number, place), place)
        for piece, hits in zip(pieces, found):
            yield piece["body"], np.array([s for number, s in hits if _place(piece, s) != first[number]], np.int32)


def remove_repeated_phrases(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            length: int = LENGTH) -> DataFrame:
    """Texts without the words of any phrase of ``length`` words that also starts earlier.

    Earlier means in a text with a smaller id or before in the same text.
    Returns per row its ``id``, ``n_words``, ``n_removed``, the remaining words
    joined by spaces (``kept``) and their SHA-256 ``kept_sha256``.  A null text has no words.
    """
    rule = Rule(read=word_hashes, length=length, anchor=max(1, length // 3), keep_first=True,
                compare=lambda groups: later_phrases(groups, length))
    found = recurring_spans(docs, rule, id_col, text_col)

    def make():
        def work(batch: pa.RecordBatch) -> dict:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                words, kept, end = (text or "").encode().split(), [], 0
                for low, high in merged([(s["low"], s["high"]) for s in spans or ()]):
                    kept += words[end:low]
                    end = high
                kept += words[end:]
                left = b" ".join(kept)
                rows.append((len(words), len(words) - len(kept), left.decode(), hashlib.sha256(left).hexdigest()))
            count, removed, left, digest = zip(*rows) if rows else ((),) * 4
            return {"id": batch.column("id"), "n_words": pa.array(count, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                    "kept": pa.array(left, pa.string()), "kept_sha256": pa.array(digest, pa.string())}

        return work

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_batches(found, f"id {id_type}, n_words bigint, n_removed bigint, kept string, kept_sha256 string", make)


def document_repeated_phrases(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats 20-word phrases from before, and a digest of the rest."""
    found = remove_repeated_phrases(documents(spark, base))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", "kept_sha256")
