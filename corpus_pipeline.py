"""Preparation of a training corpus: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes all documents that the one before kept and returns them with
the same columns; the last adds token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import bpe, decontaminate, simhash, suffix_dedup, toxicity
from shopflow.llm.common import documents
from shopflow.session import new_job_dir
from shopflow.sources.tables import read_table

#: Strings of this many bytes, some 40 words, stay only where they stand first.
REPEATED_BYTES = 240


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return toxicity.score_toxicity(rows, model, "row").where("score < 0.5").select("id.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; of equal rows one stays."""
    mark = F.xxhash64("doc_id", "text")
    groups = simhash.near_duplicate_groups(docs.select(F.struct("doc_id", mark.alias("mark")).alias("key"), "text"), "key")
    first = groups.where(F.col("id") == F.col("component")).select(F.col("id.mark").alias("kept_mark")).distinct()
    marked = docs.withColumn("_mark", mark)
    kept = marked.join(first, marked["_mark"] == first["kept_mark"], "left_semi")
    return kept.dropDuplicates(["_mark", "doc_id"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first copy of each repeated passage and cut out the others; documents left blank go."""
    found = suffix_dedup.remove_repeated_strings(docs, length=REPEATED_BYTES, returned=F.struct(*docs.columns), keep_first=True)
    text = F.when(F.col("n_removed") > 0, F.col("left")).otherwise(F.col("id.text"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        chars = F.when(F.col("n_removed") > 0, F.char_length("left")).otherwise(F.col("id.n_chars"))
        changed["n_chars"] = chars.cast(docs.schema["n_chars"].dataType)
    return found.where("n_removed = 0 or trim(left) <> ''").select(
        *[changed.get(c, F.col("id").getField(c)).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents of which a twentieth or more is benchmark text."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = decontaminate.find_contamination(rows, read_table(spark, sf_dir, "benchmark"), "row")
    return found.where(~decontaminate.is_contaminated()).select("id.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids, as little-endian unsigned 32-bit integers, and their number.

    Columns that are already named ``n_tokens`` or ``ids`` are replaced.
    """
    docs = docs.drop("n_tokens", "ids")
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = bpe.encode_texts(rows, bpe.load_vocabulary(), "row")
    return found.select("id.*", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; each result is stored before the next stage."""
    docs, folder = documents(spark, sf_dir), new_job_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
