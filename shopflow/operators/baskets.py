"""Products bought together, counted over the baskets of all orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import checkpoint

#: Products of a basket that are paired in one group; a larger basket is spread over several groups.
GROUP_PRODUCTS = 256


def baskets(details: DataFrame) -> DataFrame:
    """Distinct (order_id, sku_id) of order lines that name both."""
    known = F.col("order_id").isNotNull() & F.col("sku_id").isNotNull()
    return details.where(known).select("order_id", "sku_id").distinct()


def _paired(items: DataFrame, group: list[str]) -> DataFrame:
    """Every pair (a, b) of the ``part`` and ``sku_id`` values in a group, a before b by product."""
    listed = items.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("sku_id", "part"))).alias("items"))
    first = listed.where(F.size("items") > 1).select(*group, "items", F.posexplode("items").alias("place", "a"))
    rest = F.slice("items", F.col("place") + 2, F.size("items"))
    return first.select(*group, "a", F.explode(rest).alias("b"))


def basket_pairs(items: DataFrame, group_products: int = GROUP_PRODUCTS) -> DataFrame:
    """(sku_a, sku_b) for every two products of a basket, once per basket.

    The products of a large basket are cut into parts by hash, and each two
    parts meet in a group of their own, so no task holds a whole large basket.
    """
    sizes = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > group_products)
    parts = sizes.select("order_id", F.ceil(2 * F.col("n") / group_products).cast("int").alias("parts"))
    sized = items.join(parts, "order_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("sku_id"), F.col("parts")).cast("int")
    met = sized.withColumn("part", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cells = met.select("order_id", "sku_id", "part", F.least("part", "other").alias("low"),
                       F.greatest("part", "other").alias("high"))
    # Products of one part meet in all its groups, but count in the one where the part meets itself.
    counted = (F.least("a.part", "b.part") == F.col("low")) & (F.greatest("a.part", "b.part") == F.col("high"))
    return (_paired(cells, ["order_id", "low", "high"]).where(counted)
            .select(F.col("a.sku_id").alias("sku_a"), F.col("b.sku_id").alias("sku_b")))


def bought_together(details: DataFrame) -> DataFrame:
    """Per pair of products: baskets with both and with each, and how far both exceed chance (``lift``)."""
    items = checkpoint(baskets(details))
    total = items.agg(F.count_distinct("order_id")).first()[0]
    each = items.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = basket_pairs(items).groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("baskets"))
    with_a = each.select(F.col("sku_id").alias("sku_a"), F.col("n").alias("baskets_a"))
    with_b = each.select(F.col("sku_id").alias("sku_b"), F.col("n").alias("baskets_b"))
    lift = F.col("baskets").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.join(with_a, "sku_a").join(with_b, "sku_b").select(
        "sku_a", "sku_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))
