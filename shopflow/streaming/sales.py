"""Sale job: orders, order lines and user changes of the feed become searchable sale documents.

One query reads the change feed.  Each micro-batch first stores its orders,
lines and user changes, so that user changes apply to the sales of the same
batch.  Then it joins again only the lines that the batch can affect: its own,
those of its orders, and those whose buyer changed before they were joined.  A
line within ten minutes of its order becomes a document with the buyer as of
that time; a document whose line no longer matches is withdrawn.  The documents
therefore equal the batch table after every micro-batch, however late a row or
a newer version of it arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.text import to_money
from shopflow.operators import changes as C
from shopflow.operators import sales as S
from shopflow.operators import search as SE
from shopflow.session import new_job_dir
from shopflow.sources.keyed_table import BATCH_COL, KeyedTable
from shopflow.sources.tables import BINLOG, CUSTOM_WORDS, USER_SNAPSHOT, read_table, stream_table
from shopflow.streaming.changes import _order_versions
from shopflow.streaming.common import REPLAY_TRIGGER, await_all, with_trigger

_S = T.StringType()
_VERSION = [T.StructField("change_ts", T.TimestampType()), T.StructField("seq", T.LongType()),
            T.StructField("entry_id", T.LongType()), T.StructField("row_no", T.IntegerType())]
USER_SCHEMA = T.StructType([T.StructField(c, _S) for c in C.USER_COLUMNS] + _VERSION)
ORDER_SCHEMA = T.StructType(
    [T.StructField("id", _S), T.StructField("order_status", _S), T.StructField("create_time", T.TimestampType()),
     T.StructField("user_id", _S), T.StructField("create_date", T.DateType()), T.StructField("reason", _S)] + _VERSION)
LINE_SCHEMA = T.StructType(
    [T.StructField("id", _S), T.StructField("order_id", _S), T.StructField("sku_id", _S),
     T.StructField("sku_price", T.DecimalType(18, 2)), T.StructField("sku_name", _S)] + _VERSION)
DOC_SCHEMA = T.StructType(
    [T.StructField("order_detail_id", _S), T.StructField("order_id", _S),
     T.StructField("order_status", _S), T.StructField("create_time", T.TimestampType()),
     T.StructField("user_id", _S), T.StructField("sku_id", _S), T.StructField("user_gender", _S),
     T.StructField("user_age", T.IntegerType()), T.StructField("user_level", _S),
     T.StructField("sku_price", T.DecimalType(18, 2)), T.StructField("sku_name", _S),
     T.StructField("tokens", T.ArrayType(_S)), T.StructField("joined_at", T.TimestampType()),
     T.StructField("withdrawn", T.BooleanType()), T.StructField("dt", T.DateType())])


def user_versions(out: str) -> KeyedTable:
    """Every user insert and update keyed by (id, entry_id, row_no)."""
    return KeyedTable(f"{out}/user_versions", USER_SCHEMA, ["id", "entry_id", "row_no"])


def order_versions(out: str) -> KeyedTable:
    """Newest inserted version of each order, rejected ones included."""
    return KeyedTable(f"{out}/sale_orders", ORDER_SCHEMA, ["id"], C.VERSION_ORDER)


def line_versions(out: str) -> KeyedTable:
    """Newest inserted version of each order line."""
    return KeyedTable(f"{out}/sale_lines", LINE_SCHEMA, ["id"], C.VERSION_ORDER)


def doc_table(out: str) -> KeyedTable:
    """Sale documents keyed by (dt, order_detail_id), by dt; the latest batch wins."""
    return KeyedTable(f"{out}/sale_docs", DOC_SCHEMA, ["dt", "order_detail_id"], partition_by="dt", deleted_col="withdrawn")


def _columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema]


def _store_changes(batch: DataFrame, batch_id: int, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Store the batch's newest orders and lines and its user changes, and return them as stored.

    Raw entries are read once for each table; cached, they take many times the space of their files.
    """
    orders = _order_versions(C.latest_per_key(C.decode(C.changed_rows(batch, "order_info", ["INSERT"]), C.ORDER_COLUMNS), "id"))
    lines = C.latest_per_key(C.decode(C.changed_rows(batch, "order_detail", ["INSERT"]), C.DETAIL_COLUMNS), "id")
    lines = lines.withColumn("sku_price", to_money(F.col("order_price")))
    users = C.user_changes(batch).where(F.col("id").isNotNull()).select(*_columns(USER_SCHEMA))
    stored = []
    for table, rows in ((order_versions(out), orders), (line_versions(out), lines), (user_versions(out), users)):
        table.write_batch(rows, batch_id)
        stored.append(table.versions(batch.sparkSession).where(F.col(BATCH_COL) == batch_id).drop(BATCH_COL))
    return tuple(stored)


def _touched_lines(spark: SparkSession, orders: DataFrame, lines: DataFrame, users: DataFrame, batch_id: int,
                   out: str) -> DataFrame:
    """Ids of the lines whose document can change with these orders, lines and user changes."""
    of_orders = line_versions(out).versions(spark).join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    touched = lines.select("id").union(of_orders.select("id"))
    since = users.agg(F.min("change_ts")).first()[0]
    if since is not None:
        # Documents joined at or after a change of their buyer; none, unless the change comes late.
        changed = users.groupBy(F.col("id").alias("user_id")).agg(F.min("change_ts").alias("since"))
        late = doc_table(out).versions(spark, before=batch_id).where(F.col("joined_at") >= F.lit(since)).join(changed, "user_id")
        touched = touched.union(late.where(F.col("joined_at") >= F.col("since")).select("order_detail_id"))
    return touched.distinct()


def start_sale_job(spark: SparkSession, entries: DataFrame, snapshot: DataFrame, known: SE.Dictionary,
                   out: str, checkpoints: str, trigger: dict | None = None):
    """Keep the sale documents below ``out`` current; returns the queries."""
    docs = doc_table(out)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            spark_ = batch.sparkSession
            touched = _touched_lines(spark_, *_store_changes(batch, batch_id, out), batch_id, out).persist()
            lines = line_versions(out).read(spark_, only=touched)
            orders = order_versions(out).read(spark_, only=lines.select(F.col("order_id").alias("id")))
            matches = S.match_details(orders.where(F.col("reason").isNull()), lines).withColumn(
                "joined_at", F.greatest("o_ts", "d_ts"))
            # Only the buyers of these lines; history is per user, so this is exact.
            buyers = matches.select(F.col("user_id").alias("id")).where(F.col("id").isNotNull()).distinct()
            own = user_versions(out).versions(spark_).join(buyers, "id", "left_semi")
            seed = snapshot.join(buyers, F.col("user_id").cast("string") == F.col("id"), "left_semi")
            sold = S.enrich_as_of(matches, C.user_history(seed, own), keep=["joined_at"])
            sold = SE.with_tokens(sold, known).withColumn("withdrawn", F.lit(False)).persist()
            key = ["dt", "order_detail_id"]
            stored = docs.read(spark_, only=touched.select(F.col("id").alias("order_detail_id")), columns=[], before=batch_id)
            gone = stored.join(sold.select(*key), key, "left_anti").withColumn("withdrawn", F.lit(True))
            docs.write_batch(sold.unionByName(gone, allowMissingColumns=True), batch_id)
            sold.unpersist()
            touched.unpersist()

    return [with_trigger(entries.writeStream.foreachBatch(upsert)
                         .option("checkpointLocation", f"{checkpoints}/sales"), trigger).start()]


def read_docs(spark: SparkSession, out: str, where: Column | None = None) -> DataFrame:
    """Current sale documents with their tokens; a condition ``where`` on dt limits what is read."""
    return doc_table(out).read(spark, where=where).select(*S.SALE_COLUMNS, "tokens")


def replay(spark: SparkSession, base: str, job: str) -> str:
    """Run the job over the whole change feed and stop; returns its output folder."""
    root = new_job_dir(spark, job)
    known = SE.dictionary(read_table(spark, base, CUSTOM_WORDS))
    await_all(start_sale_job(spark, stream_table(spark, base, BINLOG), read_table(spark, base, USER_SNAPSHOT), known,
                             f"{root}/out", f"{root}/checkpoints", REPLAY_TRIGGER))
    return f"{root}/out"


def sale_detail_stream(spark: SparkSession, base: str) -> DataFrame:
    """Sale documents as the job stores them after replaying the change feed."""
    return read_docs(spark, replay(spark, base, "sale_detail_stream")).select(*S.SALE_COLUMNS)
