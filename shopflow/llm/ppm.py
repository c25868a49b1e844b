"""Scoring texts by prediction by partial matching (PPM).

The model predicts each byte from the five before it.  Where that context has
never been followed by the byte, it escapes to the next shorter context, and
symbols that the longer context could have predicted are excluded there.  The
trie of contexts is a table of counts of six-symbol strings; all costs follow
from it by one join and one window for each order.

The table grows with the corpus and is never sent out whole.  Texts are dealt
into blocks of bounded size; each block asks for the strings and words that it
contains and gets their costs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.common import documents, fold_of, slices, stored, text_bytes

#: Symbols of a counted string: the context and the byte after it.
ORDER = 6
#: 256 stands before and after each text; symbols take nine bits.
BORDER, WIDTH, SYMBOLS = 256, 9, 257
#: Text of a block, and of a numpy step while counting and while a block is looked up, in bytes.
BLOCK_BYTES, STEP, LOOKUP_STEP = 32 << 20, 2 << 20, 1 << 19
#: Bytes with A-Z lower-cased.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def text_strings(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the six-symbol strings that end at each byte (A-Z lower-cased) and at the end of each text, and their rows."""
    flat, edges = text_bytes(column)
    sizes, rows = np.diff(edges), np.arange(len(edges) - 1)
    symbols = np.full(len(flat) + ORDER * len(rows), BORDER, np.int64)
    symbols[np.arange(len(flat)) + np.repeat(rows * ORDER + ORDER - 1, sizes)] = LOWER[flat]
    row = np.repeat(rows, sizes + 1)
    code, count = np.zeros(max(len(symbols) - ORDER + 1, 0), np.int64), len(symbols) - ORDER + 1
    for k in range(ORDER if len(rows) else 0):
        code <<= WIDTH
        code |= symbols[k:k + count]
    return code[np.arange(len(row)) + row * (ORDER - 1)], row


def text_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Negative 63-bit hashes of the words (A-Z lower-cased) and the end of each text, and their rows."""
    keys, counts, digest = [], [], xxhash.xxh3_64_intdigest
    for text in column.to_pylist():
        words = (text or "").encode().lower().split()
        keys += map(digest, words)
        keys.append(digest(b""))
        counts.append(len(words) + 1)
    hashes = np.array(keys, np.uint64) | np.uint64(1 << 63)
    return hashes.view(np.int64), np.repeat(np.arange(len(counts)), counts)


def _counted(docs: DataFrame) -> DataFrame:
    """Total count in learned texts of every string of the corpus and of every learned word."""
    def run(batches):
        for batch in batches:
            for piece in slices(batch, "text", STEP):
                learned = piece.column("learned").to_numpy(zero_copy_only=False)
                strings, row = text_strings(piece.column("text"))
                words, word_row = text_words(piece.column("text"))
                # The lowest bit tells whether the string is learned, so one sort gives strings and counts.
                marked = np.sort(strings << 1 | learned[row])
                every = marked >> 1
                first = np.flatnonzero(np.diff(every, prepend=-1))
                every, counts = every[first], np.add.reduceat(marked & 1, first)
                known, m = np.unique(words[learned[word_row]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.r_[every, known]), pa.array(np.r_[counts, m])], ["key", "n"])

    return docs.select("text", "learned").mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def string_costs(strings: DataFrame) -> DataFrame:
    """Natural log-probability (``value``) of the last symbol of each string (``key``, with count ``n``).

    Strings with a count of zero get the cost of escaping to shorter contexts.
    """
    lower = None
    for size in range(1, ORDER + 1):
        part = F.col("key").bitwiseAND(F.lit((1 << WIDTH * size) - 1))
        level = strings.groupBy(part.alias("w")).agg(F.sum("n").alias("n")) if size < ORDER else strings.select(F.col("key").alias("w"), "n")
        if lower is not None:
            # Joined before the sums over a context, so that these need one shuffle together.
            short = lower.select(F.col("w").alias("s"), *[F.col(c).alias(f"{c}_s") for c in ("n", "total", "kinds", "after", "cost")])
            level = level.withColumn("s", F.col("w").bitwiseAND(F.lit((1 << WIDTH * (size - 1)) - 1))).join(short, "s").drop("s")
        around = Window.partitionBy("context")
        sums = {"total": F.col("n"), "kinds": (F.col("n") > 0).cast("bigint")}
        if lower is not None:
            sums["excluded"] = F.when(F.col("n") > 0, F.col("n_s")).otherwise(0)
        level = level.withColumn("context", F.shiftright("w", WIDTH)).withColumns({c: F.sum(x).over(around) for c, x in sums.items()})
        # Of 2 * total shares a symbol has 2 * n - 1; one for each kind is left for escaping.
        total, kinds, n = 2 * F.col("total"), F.col("kinds"), F.col("n")
        if lower is None:
            # Below the shortest context every symbol not seen yet is equally likely.
            after, start = -F.log(F.greatest(SYMBOLS - kinds, F.lit(1)).cast("double")), F.lit(-math.log(SYMBOLS))
        else:
            left, fresh = F.greatest(2 * (F.col("total_s") - F.col("excluded")), F.lit(1)), F.col("kinds_s") - kinds
            escape = F.when(fresh > 0, F.log(fresh / left)).otherwise(0.0)
            after = F.when(F.col("n_s") > 0, F.log((2 * F.col("n_s") - 1) / left)).otherwise(escape + F.col("after_s"))
            start = F.col("cost_s")
        level = level.withColumn("after", after)
        cost = (F.when(n > 0, F.log((2 * n - 1) / total))
                .when(total > 0, F.log(kinds / total) + F.col("after")).otherwise(start))
        lower = level.withColumn("cost", cost)
    return lower.select(F.col("w").alias("key"), F.col("cost").alias("value"))


class Lookup:
    """Values of 64-bit keys, found by a hash of the key."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.bits = max(8, int(len(keys)).bit_length())
        slot = self._slot(keys)
        order = np.argsort(slot, kind="stable")
        self.keys, self.values = np.r_[keys[order], 0], np.r_[values[order], 0.0]
        del slot, order
        first = self._slot(self.keys[:-1])
        self.start = np.searchsorted(first, np.arange((1 << self.bits) + 1)).astype(np.int32)
        self.most = int(np.diff(self.start).max(initial=0))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Values of the given keys; an unknown key has 0."""
        at, result = self.start[self._slot(keys)], np.zeros(len(keys))
        open_ = np.arange(len(keys))
        for _ in range(self.most):
            place = np.minimum(at[open_], len(self.keys) - 1)
            hit = self.keys[place] == keys[open_]
            result[open_[hit]] = self.values[place[hit]]
            open_ = open_[~hit]
            at[open_] += 1
        return result


def score_texts(docs: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text",
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log10 probability of each text (``score``) under the model learned from the rows where ``learned`` holds.

    Like the baseline, the model reads texts with A-Z lower-cased.

    Also returns a word-frequency baseline: ``n_tokens`` (words and the end of
    the text), how many of them were learned (``n_known``), the number of
    learned tokens ``train_tokens`` and the add-one unigram ``base_score``.
    Null texts are empty; they have only an end.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    counts = stored(_counted(texts))
    words = counts.where("key < 0")
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    values = words.select("key", F.col("n").cast("double").alias("value")).union(string_costs(counts.where("key >= 0")))
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))

    def ask(table: pa.Table) -> pa.Table:
        keys, fresh = np.zeros(0, np.int64), []
        for batch in table.to_batches():
            for piece in slices(batch, "text", LOOKUP_STEP):
                fresh += [np.unique(text_strings(piece.column("text"))[0]), np.unique(text_words(piece.column("text"))[0])]
                # Merged once they are as many as the keys so far, so that repeats do not pile up.
                if sum(map(len, fresh)) > max(len(keys), STEP):
                    keys, fresh = np.unique(np.concatenate([keys, *fresh])), []
        keys = np.unique(np.concatenate([keys, *fresh]))
        pa.default_memory_pool().release_unused()  # workers live on after the block
        block = table.column("block")[0].as_py()
        return pa.table({"block": pa.array(np.full(len(keys), block, np.int32)), "key": keys})

    def score(table: pa.Table, costs: pa.Table) -> pa.Table:
        find = Lookup(costs.column("key").to_numpy(), costs.column("value").to_numpy())
        pa.default_memory_pool().release_unused()
        parts = []
        for batch in table.to_batches():
            for piece in slices(batch, "text", LOOKUP_STEP):
                rows = piece.num_rows
                strings, row = text_strings(piece.column("text"))
                total = np.bincount(row, find(strings), rows) / math.log(10)
                keys, row = text_words(piece.column("text"))
                n = find(keys)
                base = np.bincount(row, np.log10((n + 1) / (tokens + kinds + 1)), rows)
                parts.append(pa.table({
                    "id": piece.column("id"), "n_tokens": np.bincount(row, minlength=rows).astype(np.int64),
                    "n_known": np.bincount(row, n > 0, rows).astype(np.int64),
                    "train_tokens": np.full(rows, tokens, np.int64), "base_score": base, "score": total}))
        return pa.concat_tables(parts) if parts else pa.table({
            "id": pa.array([], table.schema.field("id").type), "n_tokens": pa.array([], pa.int64()), "n_known": pa.array([], pa.int64()),
            "train_tokens": pa.array([], pa.int64()), "base_score": pa.array([], pa.float64()), "score": pa.array([], pa.float64())})

    asked = dealt.groupBy("block").applyInArrow(ask, "block int, key bigint").join(values, "key").select("block", "key", "value")
    return dealt.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(
        score, f"id {id_type}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Language-model and baseline scores of every document; a seventh of the ids is never learned from."""
    scores = score_texts(documents(spark, base), fold_of(7) != 2).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", (fold_of(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
