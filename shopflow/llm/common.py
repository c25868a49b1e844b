"""Shared pieces of the training-text operators: reading, folds, checkpoints and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import shopflow
from shopflow.session import new_job_dir
from shopflow.sources.tables import read_table

# Functions travel to the executors with their code, so the package need not be installed there.
cloudpickle.register_pickle_by_value(shopflow)

#: Text handed to one numpy step, in bytes; a longer document is a step of its own.
STEP_BYTES = 16 << 20


def documents(spark: SparkSession, base: str) -> DataFrame:
    """The ``documents`` table below ``base``."""
    return read_table(spark, base, "documents")


def fold_of(modulus: int, id_col: str = "doc_id") -> Column:
    """Remainder of the CRC-32 of the id's text; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % modulus


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and go on from there.

    That takes less room than a checkpoint.  The rows read back have no known
    partitioning, so a later join shuffles both sides and can split a hot key.
    """
    folder = f"{new_job_dir(df.sparkSession, 'text_rows')}/rows"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def slices(batch: pa.RecordBatch, text_col: str = "text",
           step_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``step_bytes`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + step_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_batches(df: DataFrame, schema: str, make: Callable[[], Callable[[pa.RecordBatch], dict]],
                text_col: str = "text") -> DataFrame:
    """Run a function over bounded slices of ``df`` and return its columns.

    ``make`` runs once per task and returns the function, so models and caches
    are set up once; the function maps a slice to Arrow columns named in ``schema``.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for piece in slices(batch, text_col):
                columns = work(piece)
                yield pa.RecordBatch.from_arrays([columns[name] for name in names], names)

    return df.mapInArrow(run, schema)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a string column as one byte array, and the offset where each begins.

    The offsets have one entry more than there are rows; a null is an empty text.
    """
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, kind)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[edges[0]: edges[-1]], edges - edges[0]


#: Byte table that lower-cases A-Z and turns every other ASCII character but 0-9 and a-z into a space.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32
              for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters, as UTF-8."""
    return (text or "").encode().translate(PLAIN).split()


def labelled_sample(labels: DataFrame, label_col: str, limit: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``limit`` labelled ids with their 0/1 ``label``, chosen by a hash of the id.

    Null ids and labels are left out; an id with both labels counts as 1.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    return (known.groupBy(F.col(id_col).alias("label_id")).agg(F.max(label_col).cast("int").alias("label"))
            .orderBy(F.xxhash64("label_id"), "label_id").limit(limit))


def labelled_texts(docs: DataFrame, sample: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts of the sampled ids with their label.  The sample's limit bounds what is broadcast."""
    texts = docs.select(F.col(id_col).alias("label_id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(sample), "label_id").select("text", "label")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, rounds: int = 50) -> np.ndarray:
    """Coefficients (the intercept last) of a ridge logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta))
        step = np.linalg.solve(hessian, x.T @ (y - p) - ridge * beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return beta


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))
