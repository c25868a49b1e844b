"""Mirror job: keeps a current copy of every shop table from the change feed.

The user dump is loaded first.  Each micro-batch then stores the last version
of every record it changes, deletes included, in a folder per shop table;
readers take the last version of each record over all batches.  Changed rows
that cannot be applied go to a quarantine with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators import mirror as M
from shopflow.session import new_job_dir
from shopflow.sources.keyed_table import KeyedTable
from shopflow.sources.tables import BINLOG, USER_SNAPSHOT, read_table, stream_table
from shopflow.streaming.common import REPLAY_TRIGGER, await_all, with_trigger

_VERSION = [T.StructField("seq", T.LongType()), T.StructField("entry_id", T.LongType()), T.StructField("row_no", T.IntegerType())]
_TEXT = lambda *names: [T.StructField(name, T.StringType()) for name in names]
# ``shop_table`` repeats the table's name as the folder's name, where an empty name could not be told from none.
RECORD_SCHEMA = T.StructType([*_TEXT("table_name", "id", "value"), T.StructField("changed_at", T.TimestampType()),
                              T.StructField("deleted", T.BooleanType()), *_VERSION, *_TEXT("shop_table")])
REJECT_SCHEMA = T.StructType([*_VERSION[1:], *_TEXT("table_name", "id", "op", "reason")])
DUMP_BATCH = -1


def record_table(out: str) -> KeyedTable:
    """Versions of all records, in one folder per shop table."""
    return KeyedTable(f"{out}/mirror", RECORD_SCHEMA, ["table_name", "id"], M.C.VERSION_ORDER,
                      partition_by="shop_table", deleted_col="deleted")


def reject_table(out: str) -> KeyedTable:
    """Changed rows that could not be applied, one per entry and row position."""
    return KeyedTable(f"{out}/mirror_rejects", REJECT_SCHEMA, ["entry_id", "row_no"])


def start_mirror_job(spark: SparkSession, entries: DataFrame, snapshot: DataFrame, out: str, checkpoints: str,
                     trigger: dict | None = None):
    """Load the dump, then apply the feed's inserts, updates and deletes to the tables below ``out``."""
    records, rejects = record_table(out), reject_table(out)
    folder = F.col("table_name").alias("shop_table")
    records.write_batch(M.dump_records(snapshot).select("*", folder), DUMP_BATCH)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Raw entries are read twice rather than cached, where they take many times the space of their files.
        if not batch.isEmpty():
            versions = M.record_changes(batch).where(F.col("reason").isNull())
            records.write_batch(M.latest_records(versions).select("*", folder), batch_id)
            rejects.write_batch(M.mirror_rejects(batch), batch_id)

    return [with_trigger(entries.writeStream.foreachBatch(apply)
                         .option("checkpointLocation", f"{checkpoints}/mirror"), trigger).start()]


def read_mirror(spark: SparkSession, out: str, table: str | None = None) -> DataFrame:
    """Current records of all tables, or of one, whose folders alone are then read."""
    where = None if table is None else F.col("shop_table") == F.lit(table)
    return record_table(out).read(spark, where=where).select("table_name", "id", "value", "changed_at")


def read_mirror_rejects(spark: SparkSession, out: str) -> DataFrame:
    """Quarantine of changed rows that could not be applied."""
    return reject_table(out).read(spark)


def shop_mirror(spark: SparkSession, base: str) -> DataFrame:
    """All current shop records as the mirror job leaves them after replaying the feed."""
    root = new_job_dir(spark, "shop_mirror")
    await_all(start_mirror_job(spark, stream_table(spark, base, BINLOG), read_table(spark, base, USER_SNAPSHOT),
                               f"{root}/out", f"{root}/checkpoints", REPLAY_TRIGGER))
    return read_mirror(spark, f"{root}/out")
