"""Ranked keyword search over all documents by Block-Max MaxScore.

Documents are indexed in shards.  Within a shard they are numbered by length,
and each term's postings are packed in blocks with their greatest term
frequency; with the shortest document of the block this bounds every score in
it.  A query first reads the lists whose bounds could lift a document to its
current top results alone.  Of the other lists it unpacks only blocks whose
bound can still bring a candidate there.  Each task carries a query's best
documents from shard to shard, and the tasks' results are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shopflow.llm.common import PLAIN, documents, slices, stored, text_bytes
from shopflow.session import new_job_dir
from shopflow.sources.tables import read_table

#: Postings in a block.
BLOCK = 64
#: Term frequencies from here on stand in a list of their own instead of one byte.
LARGE = 255
#: Text of one shard, in bytes; a longer document is a shard of its own.
SHARD_BYTES = 16 << 20
#: Documents in a shard, so that their numbers take two bytes.
SHARD_ROWS = 1 << 16
#: Text of the queries answered in one pass over the index, in bytes.
QUERY_BYTES = 8 << 20
#: Text split into words at a time, in bytes.
PIECE = 1 << 20
TOP = 20

INDEX_SCHEMA = ("n_docs bigint, n_terms bigint, ids binary, sizes binary, terms array<string>, dfs array<int>, "
                "firsts binary, tops binary, numbers binary, tfs binary, large_at binary, large_tfs binary")


def word_pieces(data: bytes):
    """Lists of the lower-cased words of a text, a megabyte of it at a time."""
    plain, start = data.translate(PLAIN), 0
    while start < len(plain):
        stop = plain.find(b" ", start + PIECE)
        stop = len(plain) if stop < 0 else stop
        yield plain[start:stop].split()
        start = stop


def build_shard(batch: pa.RecordBatch) -> dict | None:
    """Packed postings of one run of documents (``id``, ``text``), or None if they have no words."""
    flat, edges = text_bytes(batch.column("text"))
    data, vocabulary = flat.tobytes(), defaultdict(count().__next__)
    tokens, sizes = [], np.zeros(batch.num_rows, np.int64)
    for row in range(batch.num_rows):
        for words in word_pieces(data[edges[row]:edges[row + 1]]):
            tokens.append(np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words)))
            sizes[row] += len(words)
    if not sizes.any():
        return None
    order = np.argsort(sizes, kind="stable")
    order = order[sizes[order] > 0]
    number = np.zeros(batch.num_rows, np.int64)
    number[order] = np.arange(len(order))
    key = np.concatenate(tokens).astype(np.int64) * SHARD_ROWS + np.repeat(number, sizes)
    key, tf = np.unique(key, return_counts=True)
    term, doc = key // SHARD_ROWS, key % SHARD_ROWS
    dfs = np.bincount(term, minlength=len(vocabulary))
    starts = _block_starts(dfs)[0]
    large = np.flatnonzero(tf >= LARGE)
    return {"n_docs": len(order), "n_terms": int(sizes.sum()),
            "ids": batch.column("id").to_numpy()[order].tobytes(), "sizes": sizes[order].tobytes(),
            "terms": [word.decode() for word in vocabulary], "dfs": dfs.tolist(),
            "firsts": doc[starts].astype(np.uint16).tobytes(), "tops": np.maximum.reduceat(tf, starts).tobytes(),
            "numbers": doc.astype(np.uint16).tobytes(), "tfs": np.minimum(tf, LARGE).astype(np.uint8).tobytes(),
            "large_at": large.tobytes(), "large_tfs": tf[large].tobytes()}


def _block_starts(dfs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Posting at which each block starts, and the first block of each term with the end added."""
    blocks = -(-dfs // BLOCK)
    first = np.concatenate([[0], np.cumsum(blocks)])
    place = np.arange(first[-1]) - np.repeat(first[:-1], blocks)
    return np.repeat(np.cumsum(dfs) - dfs, blocks) + place * BLOCK, first


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store one row of packed postings per shard of documents.

    Ids must be whole numbers; rows without one are left out.  Repeated rows are
    documents of their own.  The index holds every term and no statistics of the
    whole corpus, so shards of later documents can be added to it.
    """
    names = [part.split()[0] for part in INDEX_SCHEMA.split(", ")]

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, SHARD_ROWS):
                for part in slices(batch.slice(start, SHARD_ROWS), step_bytes=SHARD_BYTES):
                    shard = build_shard(part)
                    if shard:
                        kinds = {"terms": pa.list_(pa.string()), "dfs": pa.list_(pa.int32())}
                        yield pa.RecordBatch.from_arrays([pa.array([shard[n]], kinds.get(n)) for n in names], names)

    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return stored(texts.mapInArrow(run, INDEX_SCHEMA))


def impact(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """Saturating weight of a term frequency in a document of relative length ``norm``."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * norm)


class Shard:
    """Postings of one index row, unpacked on demand."""

    def __init__(self, row: dict, n_docs: int, n_terms: int) -> None:
        read = lambda name, kind: np.frombuffer(row[name], kind)
        self.ids = read("ids", np.int64)
        # Whole numbers of any size, computed once for each length.
        sizes, place = np.unique(read("sizes", np.int64), return_inverse=True)
        self.norm = np.array([75 + 25 * n * n_docs // n_terms for n in sizes.tolist()], np.int64)[place]
        self.term_of = {term: i for i, term in enumerate(row["terms"])}
        dfs = np.array(row["dfs"], np.int64)
        self.ends = np.cumsum(dfs)
        self.starts, self.blocks = _block_starts(dfs)
        self.firsts = read("firsts", np.uint16).astype(np.int64)
        self.bounds = impact(read("tops", np.int64), self.norm[self.firsts])
        self.term_bounds = np.maximum.reduceat(self.bounds, self.blocks[:-1])
        self.numbers, self.tfs = read("numbers", np.uint16), read("tfs", np.uint8)
        self.large_at, self.large_tfs = read("large_at", np.int64), read("large_tfs", np.int64)

    def unpack(self, term: int, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents and impacts of a term's postings, in all blocks or the ``chosen`` ones."""
        if chosen is None:
            at = np.arange(self.starts[self.blocks[term]], self.ends[term])
        else:
            at = (self.starts[chosen][:, None] + np.arange(BLOCK)).ravel()
            at = at[at < self.ends[term]]
        docs, tf = self.numbers[at].astype(np.int64), self.tfs[at].astype(np.int64)
        large = np.flatnonzero(tf == LARGE)
        tf[large] = self.large_tfs[np.searchsorted(self.large_at, at[large])]
        return docs, impact(tf, self.norm[docs])

    def search(self, weights: dict[str, int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that score ``least`` or more."""
        lists = [(self.term_of[t], w) for t, w in weights.items() if t in self.term_of]
        lists.sort(key=lambda item: item[1] * self.term_bounds[item[0]])
        bounds = [int(w * self.term_bounds[t]) for t, w in lists]
        # Documents found in none but the first lists, the non-essential ones, stay below ``least``.
        rest, essential = 0, 0
        while essential < len(lists) and rest + bounds[essential] < least:
            rest += bounds[essential]
            essential += 1
        score = np.zeros(len(self.ids), np.int64)
        for term, weight in lists[essential:]:
            docs, value = self.unpack(term)
            score[docs] += weight * value
        found = np.flatnonzero(score)
        for (term, weight), bound in zip(lists[:essential][::-1], bounds[:essential][::-1]):
            rest -= bound
            low, high = self.blocks[term], self.blocks[term + 1]
            block = low - 1 + np.searchsorted(self.firsts[low:high], found, side="right")
            reach = np.where(block >= low, weight * self.bounds[block], 0)
            alive = score[found] + reach + rest >= least
            found, block = found[alive], block[alive]
            wanted = np.unique(block[block >= low])
            if len(wanted):
                docs, value = self.unpack(term, wanted)
                place = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                score[found] += np.where(docs[place] == found, weight * value[place], 0)
        found = found[score[found] >= least]
        return self.ids[found], score[found]


def _best(ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:top]
    return ids[order], scores[order]


def _search_block(index: DataFrame, queries: list[tuple], kind: DataType, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """The best documents of each task for queries (id, text) of bounded size, whose ids are of type ``kind``."""
    spark, terms = index.sparkSession, {}
    for key, text in queries:
        for words in word_pieces((text or "").encode()):
            terms.setdefault(key, Counter()).update(word.decode() for word in words)
    wanted = spark.createDataFrame([(t,) for t in sorted(set().union(*terms.values()))], "term string")
    held = index.select(F.explode(F.arrays_zip("terms", "dfs")).alias("t")).select(F.col("t.terms").alias("term"), "t.dfs")
    dfs = dict(held.join(F.broadcast(wanted), "term").groupBy("term").agg(F.sum("dfs")).collect())
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in dfs.items()}
    weights = [{t: n * weight[t] for t, n in words.items() if t in weight} for words in terms.values()]
    sent = spark.sparkContext.broadcast((list(terms), weights))

    def run(batches):
        keys, weights = sent.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(keys)
        for batch in batches:
            for row in range(batch.num_rows):
                shard = Shard(batch.slice(row, 1).to_pylist()[0], n_docs, n_terms)
                for q, words in enumerate(weights):
                    ids, scores = best[q]
                    found = shard.search(words, int(scores[-1]) if len(scores) == top else 1)
                    if len(found[0]):
                        best[q] = _best(np.concatenate([ids, found[0]]), np.concatenate([scores, found[1]]), top)
        owner = np.repeat(np.arange(len(keys)), [len(ids) for ids, _ in best])
        found = [np.concatenate([b[k] for b in best] or [np.zeros(0, np.int64)]) for k in (0, 1)]
        owners = pa.array([keys[q] for q in owner], to_arrow_type(kind))
        yield pa.RecordBatch.from_arrays([owners, *map(pa.array, found)], ["query", "id", "score"])

    return index.mapInArrow(run, f"query {kind.simpleString()}, id bigint, score bigint")


def search_documents(index: DataFrame, queries: DataFrame, id_col: str = "item_id", text_col: str = "text",
                     top: int = TOP) -> DataFrame:
    """The ``top`` best documents of each query: ``query``, ``rank``, ``id`` and ``score``.

    A score sums, over the words of the query with their repeats, the word's
    rarity times its saturating frequency in the document.  Only scores above 0
    count; equal ones rank by ascending id.  An id that occurs with several
    texts is one query of all their words; equal rows count once.  Queries
    without a word found in any document have no rows.
    """
    spark = index.sparkSession
    n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    asked = queries.select(F.col(id_col).alias("query"), F.col(text_col).alias("text")).distinct()
    kind = queries.schema[id_col].dataType
    schema, folder = f"query {kind.simpleString()}, id bigint, score bigint", new_job_dir(spark, "search")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // QUERY_BYTES + 1
    spark.createDataFrame([], schema).write.parquet(f"{folder}/part=-1")
    for part in range(parts if n_docs else 0):
        rows = asked.where(F.pmod(F.xxhash64("query"), F.lit(parts)) == part).collect()
        _search_block(index, rows, kind, n_docs, n_terms, top).write.parquet(f"{folder}/part={part}")
    found = spark.read.schema(schema).parquet(folder)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.select("query", F.row_number().over(order).alias("rank"), "id", "score").where(F.col("rank") <= top)


def benchmark_search(spark: SparkSession, base: str) -> DataFrame:
    """The twenty documents closest to each benchmark item by its words."""
    found = search_documents(index_documents(documents(spark, base)), read_table(spark, base, "benchmark"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
