"""Keyed upsert table on plain Parquet, for streaming sinks.

No table format with MERGE is assumed.  Each micro-batch writes its rows to its
own folder ``<path>/batch_id=<n>/`` (optionally partitioned, e.g. by date); a
retried batch overwrites the same folder, so a replay never duplicates rows.
Readers see one row per key: the version that wins by the table's ordering
(for example the earliest startup, or the greatest change sequence), with the
batch number as the last tie-breaker.  Rows flagged as deleted hide the key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"


class KeyedTable:
    def __init__(self, path: str, schema: T.StructType, keys: list[str],
                 order: list[str] | None = None, smallest_wins: bool = False,
                 partition_by: str | list[str] | None = None, deleted_col: str | None = None):
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.order = order or []
        self.smallest_wins = smallest_wins
        self.partition_by = [partition_by] if isinstance(partition_by, str) else partition_by or []
        self.deleted_col = deleted_col

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's versions; rewriting the same batch_id replaces them."""
        writer = rows.select(*[f.name for f in self.schema]).write.mode("overwrite").partitionBy(*self.partition_by)
        writer.parquet(f"{self.path}/{BATCH_COL}={batch_id}")

    def versions(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Every stored version with its batch_id (empty before the first batch).

        ``before`` leaves out that batch and later ones.  A batch that reads the table
        and then writes to it needs this, since a retry replaces the files of its first try.
        """
        full = T.StructType(list(self.schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
        try:
            rows = spark.read.schema(full).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], full)
        return rows if before is None else rows.where(F.col(BATCH_COL) < before)

    def read(self, spark: SparkSession, only: DataFrame | None = None,
             columns: list[str] | None = None, before: int | None = None,
             where: Column | None = None) -> DataFrame:
        """Current rows: the winning version of each key, deleted keys removed.

        ``only`` restricts the read to versions whose values in its columns it lists.
        Its columns must be determined by the key (the key itself, a partition column
        that is part of the key, or a function of the key), so the restriction is
        applied before the winner is chosen; on a partition column the planner can
        then prune whole folders at run time.  ``columns`` limits the returned
        payload, so the scan reads only those columns besides keys and ordering.
        ``before`` is passed to :meth:`versions`.  ``where`` is a condition on the key or
        on a partition column that the key determines; the scan then lists only those folders.
        """
        rows = self.versions(spark, before)
        if where is not None:
            rows = rows.where(where)
        if only is not None:
            rows = rows.join(only.distinct(), only.columns, "left_semi")
        payload = [f.name for f in self.schema if f.name not in self.keys
                   and (columns is None or f.name in columns or f.name == self.deleted_col)]
        if self.smallest_wins:
            rank = F.struct(*self.order, (-F.col(BATCH_COL)).alias("_b"))
            best = F.min_by(F.struct(*payload), rank)
        else:
            rank = F.struct(*self.order, F.col(BATCH_COL))
            best = F.max_by(F.struct(*payload), rank)
        current = rows.groupBy(*self.keys).agg(best.alias("w")).select(
            *self.keys, *[F.col(f"w.{c}").alias(c) for c in payload])
        if self.deleted_col:
            current = current.where(~F.col(self.deleted_col)).drop(self.deleted_col)
        return current.select(*[f.name for f in self.schema if f.name != self.deleted_col
                                and (f.name in self.keys or f.name in payload)])
