"""Near-duplicate texts by SimHash fingerprints and Golay-code keys.

A 64-bit fingerprint is cut into three segments.  When two fingerprints differ
in at most two bits, one segment is equal and the next differs in at most two
bits.  The [23,12,7] Golay code maps a segment to the indices of the codewords
near it, one or six of them, such that segments within two bits share an index.
Equal segment and shared index form the join key; candidates are verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import documents, map_batches
from shopflow.operators.components import connected_components
from shopflow.session import checkpoint

#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Fingerprints compared with each other under one key; fuller keys are linked by single bit flips instead.
FULL_KEY = 256
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the Golay code.
GENERATOR = 0b101011100011
MAX_BITS = 2


def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and for each remainder the flips that lead to nearby codewords."""
    def remainder(x: int) -> int:
        for bit in range(22, 10, -1):
            if x >> bit & 1:
                x ^= GENERATOR << (bit - 11)
        return x

    high = np.array([remainder(h << 11) for h in range(4096)], np.int32)
    single = [remainder(1 << bit) for bit in range(23)]
    flips: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            found = 0
            for bit in bits:
                found ^= single[bit]
            # Remainders at distance three from the code also list the codewords at distance four.
            if weight < 4 or flips[found][0].bit_count() == 3:
                flips[found].append(sum(1 << bit for bit in bits))
    return high, np.array([row + [-1] * (6 - len(row)) for row in flips], np.int32)


def golay_indices(segment: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Six columns of codeword indices near each 23-bit value, -1 where there are fewer."""
    high, flips = tables
    near = flips[high[segment >> 11] ^ (segment & 2047)]
    return np.where(near >= 0, (segment[:, None] ^ near) >> 11, -1)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles (A-Z lower-cased, hashed by XXH64 with seed 42); no word gives 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    step, total = 1 << 16, np.zeros(64, np.int64)
    count = max(1, len(words) - shingle + 1)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for start in range(0, count, step):
        part = words[start:start + step + shingle - 1]
        rows = zip(*(part[k:] for k in range(shingle))) if len(words) >= shingle else [words]
        hashes = np.array([digest(join(row), 42) for row in rows], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id`` and fingerprint ``fp`` of each row."""
    def make():
        def work(batch: pa.RecordBatch) -> dict:
            texts = batch.column("text").to_pylist()
            return {"id": batch.column("id"), "fp": pa.array([fingerprint(t, shingle) for t in texts], pa.int64())}

        return work

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(texts, f"id {docs.schema[id_col].dataType.simpleString()}, fp bigint", make)


def golay_keys(fps: DataFrame) -> DataFrame:
    """Join keys of distinct fingerprints: about sixteen rows (``key``, ``fp``) for each."""
    def run(batches):
        tables = golay_tables()
        for batch in batches:
            fp = batch.column("fp").to_numpy()
            parts = [((fp >> low) & ((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
            keys, owners = [], []
            for k in range(3):
                near = golay_indices(parts[(k + 1) % 3], tables)
                row, column = np.nonzero(near >= 0)
                keys.append((np.int64(k) << 34) | (parts[k][row] << 12) | near[row, column])
                owners.append(fp[row])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(owners))],
                                             ["key", "fp"])

    return fps.select("fp").mapInArrow(run, "key bigint, fp bigint")


def _links_in_keys(buckets: DataFrame, max_bits: int) -> DataFrame:
    """Links among the fingerprints of each key, as one edge less than each linked set has members."""
    def run(batches):
        for batch in batches:
            a, b = [], []
            for members in batch.column("fps"):
                fps = np.unique(members.values.to_numpy())
                near = np.bitwise_count(fps[:, None] ^ fps[None, :]) <= max_bits
                root = np.arange(len(fps))
                while True:
                    low = np.where(near, root[None, :], len(fps)).min(axis=1)
                    if (low == root).all():
                        break
                    root = low
                moved = np.flatnonzero(root != np.arange(len(fps)))
                a.append(fps[moved])
                b.append(fps[root[moved]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return buckets.mapInArrow(run, "a bigint, b bigint")


def _links_by_flips(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints of overfull keys: two are within two bits if flipping at most one
    bit of each can give the same value, and at most 65 fingerprints meet at a value."""
    flips = F.array(F.lit(0).cast("bigint"), *[F.lit(1 << b if b < 63 else -(1 << 63)).cast("bigint") for b in range(64)])
    spread = fps.select("fp", F.explode(flips).alias("flip")).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("z"))
    return _links_in_keys(spread.groupBy("z").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1).select("fps"),
                          max_bits)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``id``, fingerprint ``fp`` and ``component``, the smallest id reachable over near duplicates.

    Texts are linked when their fingerprints differ in at most ``max_bits`` (0
    to 2) bits; texts without words share the fingerprint 0.  Rows keep their
    number; a group whose ids are all null has a null component.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    rows = checkpoint(fingerprints(docs, id_col, text_col, shingle))
    nodes = checkpoint(rows.groupBy("fp").agg(F.min("id").alias("first")))
    keys = golay_keys(nodes)
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = checkpoint(keys.join(shared, "key"))
    small = met.where(F.col("n") <= FULL_KEY).groupBy("key").agg(F.collect_list("fp").alias("fps")).select("fps")
    links = _links_in_keys(small, max_bits)
    links = links.union(_links_by_flips(met.where(F.col("n") > FULL_KEY).select("fp").distinct(), max_bits))
    roots = connected_components(links)
    placed = nodes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = placed.groupBy("root").agg(F.min("first").alias("component"))
    known = checkpoint(placed.join(least, "root").select("fp", "component"))
    return rows.join(known, "fp").select("id", "fp", "component")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(documents(spark, base))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))
