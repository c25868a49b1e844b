"""Removal of long strings that stand more than once in a corpus.

Candidate regions (see :mod:`shopflow.llm.passages`) are sorted in shards: a
suffix array by Larsson-Sadakane refinement and common prefixes by Kasai's scan
show which strings of the wanted length occur again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import documents, map_batches
from shopflow.llm.passages import Rule, merged, recurring_spans

LENGTH = 400


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order.

    Suffixes are grouped by their first symbols; each round sorts the groups
    that still have several members by the group of what follows, which doubles
    the sorted length.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]]
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    open_ = np.flatnonzero(~(new & np.r_[new[1:], True]))  # places in the order that are not settled
    step = 1
    while len(open_):
        at = order[open_]
        key = rank[at] * (n + 1) + rank[np.minimum(at + step, n)] + 1
        sort = np.argsort(key, kind="stable")
        at, key = at[sort], key[sort]
        order[open_] = at
        new = np.r_[True, key[1:] != key[:-1]]
        rank[at] = open_[np.flatnonzero(new)[np.cumsum(new) - 1]]
        open_ = open_[~(new & np.r_[new[1:], True])]
        step *= 2
    return order


def common_prefixes(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix in ``order`` shares with the one before it."""
    n = len(symbols)
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    before = np.r_[-1, order[:-1]][rank].tolist()
    text, shared, result = symbols.tolist(), 0, [0] * n
    for i, j in enumerate(before):
        if j < 0:
            shared = 0
            continue
        end = n - max(i, j)
        while shared < end and text[i + shared] == text[j + shared]:
            shared += 1
        result[i] = shared
        if shared:
            shared -= 1
    return np.array(result, np.int64)[order]


def repeated_strings(groups: list[list[dict]], length: int, keep_first: bool = False) -> Iterator[tuple[int, np.ndarray]]:
    """For each region the starts of strings that stand elsewhere among the given regions, too.

    With ``keep_first`` only those that also start earlier, by id (null first) and position.
    """
    pieces = [piece for group in groups for piece in group]
    if keep_first:
        pieces.sort(key=lambda p: (p["id"] is not None, p["id"], p["mark"], p["first"]))
    raw = [np.frombuffer(piece["symbols"], np.uint8).astype(np.int64) for piece in pieces]
    # A symbol of its own after each region keeps matches within regions.
    symbols = np.concatenate([part for k, x in enumerate(raw) for part in (x, [256 + k])]) if raw else np.zeros(0, np.int64)
    if not len(symbols):
        return
    order = suffix_array(symbols)
    again = common_prefixes(symbols, order) >= length
    if keep_first:
        new = ~again  # equal strings are neighbours in the order; the smallest start of each set is the first copy
        again = order != np.minimum.reduceat(order, np.flatnonzero(new))[np.cumsum(new) - 1]
    else:
        again |= np.r_[again[1:], False]
    starts = np.sort(order[again])
    edges = np.cumsum([0] + [len(x) + 1 for x in raw])
    cuts = np.searchsorted(starts, edges)
    for k, piece in enumerate(pieces):
        yield piece["body"], (starts[cuts[k]:cuts[k + 1]] - edges[k]).astype(np.int32)


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            length: int = LENGTH, returned: Column | None = None, keep_first: bool = False) -> DataFrame:
    """Texts without the bytes of any ``length``-byte string that starts anywhere else in the corpus.

    Returns per row its ``id``, ``n_bytes``, ``n_removed``, the number of removed
    runs ``n_spans``, the remaining bytes ``kept`` and their SHA-256 ``kept_sha256``.
    All copies of a string go, or with ``keep_first`` all but the one with the
    smallest id and position; a null text counts as empty.  ``left`` is the rest as
    text, without characters of which only a part is left.  ``returned`` may
    replace the id in the result, for example by a struct of all columns.
    """
    rule = Rule(read=lambda text: np.frombuffer(text.encode(), np.uint8), length=length, anchor=max(1, length // 3),
                keep_first=keep_first, compare=lambda groups: repeated_strings(groups, length, keep_first))
    found = recurring_spans(docs, rule, id_col, text_col, returned)

    def make():
        def work(batch: pa.RecordBatch) -> dict:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data, kept, end, runs = (text or "").encode(), [], 0, 0
                for low, high in merged([(s["low"], s["high"]) for s in spans or ()]):
                    kept.append(data[end:low])
                    end, runs = high, runs + 1
                left = b"".join([*kept, data[end:]])
                rows.append((len(data), len(data) - len(left), runs, left, hashlib.sha256(left).hexdigest()))
            size, removed, runs, left, digest = zip(*rows) if rows else ((),) * 5
            return {"id": batch.column("id"), "n_bytes": pa.array(size, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                    "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(left, pa.binary()),
                    "left": pa.array([x.decode("utf-8", "ignore") for x in left], pa.string()),
                    "kept_sha256": pa.array(digest, pa.string())}

        return work

    id_type = found.schema["id"].dataType.simpleString()
    return map_batches(found, f"id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, left string, "
                              "kept_sha256 string", make)


def document_repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document consists of 400-byte strings that stand elsewhere, and a digest of the rest."""
    found = remove_repeated_strings(documents(spark, base))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")
