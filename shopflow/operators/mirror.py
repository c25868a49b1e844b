"""Current copy of every shop table: the user dump with all changes of the feed applied.

A record is one id of one table.  Its last change, by (seq, entry_id, row
position), decides: a delete removes it, an insert or update makes the changed
row the whole record.  The order in which entries arrive does not matter, nor
does delivering them again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.operators import changes as C

USER_TABLE = "user_info"
APPLIED_OPS = ["INSERT", "UPDATE", "DELETE"]
VERSION_COLUMNS = ["table_name", "id", "value", "changed_at", "deleted", *C.VERSION_ORDER]


def reject_reason() -> Column:
    """Why a changed row cannot be applied: 'no_table', 'no_id', 'bad_op', or null."""
    known = F.coalesce(F.col("op").isin(*APPLIED_OPS), F.lit(False))
    return (F.when(F.col("table_name").isNull(), F.lit("no_table"))
             .when(F.col("id").isNull(), F.lit("no_id"))
             .when(~known, F.lit("bad_op")))


def record_changes(entries: DataFrame) -> DataFrame:
    """Every changed row of the feed as a version of its record, with the ``reason`` if it cannot be applied."""
    rows = C.changed_rows(entries).withColumn("id", C.field(F.col("row"), "id"))
    return rows.select("table_name", "id", C.after_image_json(F.col("row")).alias("value"),
                       F.col("change_ts").alias("changed_at"), (F.col("op") == F.lit("DELETE")).alias("deleted"),
                       *C.VERSION_ORDER, "op", reject_reason().alias("reason"))


def dump_records(snapshot: DataFrame) -> DataFrame:
    """Records of the user dump, older than any change."""
    pairs = [x for c in C.USER_COLUMNS for x in (F.lit(c), F.col("user_id" if c == "id" else c).cast("string"))]
    return snapshot.select(F.lit(USER_TABLE).alias("table_name"), F.col("user_id").cast("string").alias("id"),
                           F.to_json(F.create_map(*pairs)).alias("value"), F.col("snapshot_ts").alias("changed_at"),
                           F.lit(False).alias("deleted"), F.lit(None).cast("bigint").alias("seq"),
                           F.lit(None).cast("bigint").alias("entry_id"), F.lit(None).cast("int").alias("row_no"))


def latest_records(versions: DataFrame) -> DataFrame:
    """The deciding version of each record, deletes included."""
    payload = [c for c in VERSION_COLUMNS if c not in ("table_name", "id")]
    last = F.max_by(F.struct(*payload), F.struct(*C.VERSION_ORDER)).alias("v")
    return versions.groupBy("table_name", "id").agg(last).select("table_name", "id", "v.*")


def mirror(snapshot: DataFrame, entries: DataFrame) -> DataFrame:
    """(table_name, id, value, changed_at) of every record that remains."""
    applied = record_changes(entries).where(F.col("reason").isNull()).select(*VERSION_COLUMNS)
    return (latest_records(dump_records(snapshot).unionByName(applied)).where(~F.col("deleted"))
            .select("table_name", "id", "value", "changed_at"))


def mirror_rejects(entries: DataFrame) -> DataFrame:
    """(entry_id, row_no, table_name, id, op, reason) of changed rows that cannot be applied, each once."""
    return (record_changes(entries).where(F.col("reason").isNotNull()).dropDuplicates(["entry_id", "row_no"])
            .select("entry_id", "row_no", "table_name", "id", "op", "reason"))
