import tempfile

from pyspark.sql import types as T

from shopflow.sources.keyed_table import KeyedTable
from tests.builders import rows_of

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType()),
                       T.StructField("gone", T.BooleanType()), T.StructField("day", T.StringType())])


def _table(smallest=False):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    return KeyedTable(path, SCHEMA, ["k"], ["v"], smallest_wins=smallest, partition_by="day",
                      deleted_col="gone")


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_empty_table_reads_empty(spark):
    assert _table().read(spark).count() == 0


def test_winner_rewrite_and_deletion(spark):
    t = _table()
    t.write_batch(_df(spark, [("a", 1, False, "d1"), ("b", 5, False, "d1")]), 0)
    t.write_batch(_df(spark, [("a", 3, False, "d2"), ("b", 2, False, "d1")]), 1)
    assert rows_of(t.read(spark), "k", "v") == [("a", 3), ("b", 5)]
    t.write_batch(_df(spark, [("a", 3, False, "d2"), ("b", 2, False, "d1")]), 1)   # a retry
    assert t.versions(spark).count() == 4
    t.write_batch(_df(spark, [("a", 9, True, "d2")]), 2)
    assert rows_of(t.read(spark), "k", "v") == [("b", 5)]


def test_smallest_wins_and_restricted_read(spark):
    t = _table(smallest=True)
    t.write_batch(_df(spark, [("a", 4, False, "d1"), ("b", 7, False, "d2")]), 0)
    t.write_batch(_df(spark, [("a", 2, False, "d1"), ("b", 9, False, "d2")]), 1)
    assert rows_of(t.read(spark), "k", "v") == [("a", 2), ("b", 7)]
    only = spark.createDataFrame([("d2",)], "day string")
    assert rows_of(t.read(spark, only=only), "k", "v") == [("b", 7)]
    assert t.read(spark, columns=["day"]).columns == ["k", "day"]
