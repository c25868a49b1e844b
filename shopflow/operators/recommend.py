"""Product recommendations from what all accounts bought.

Two products are similar when many accounts bought both, measured against how
many bought either.  Each product keeps its nearest neighbours; an account is
offered the neighbours of what it bought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopflow.operators.baskets import basket_pairs
from shopflow.session import checkpoint

NEIGHBOURS, OFFERS = 50, 10
#: Similarities are summed as decimals, so that the order of the sum does not matter.
_SHARE = "decimal(18,17)"


def purchases(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Distinct (user_id, sku_id): products named by a line of one of the account's orders."""
    buyer = orders.select(F.col("id").alias("order_id"), F.nullif("user_id", F.lit("")).alias("user_id"))
    lines = details.select("order_id", F.nullif("sku_id", F.lit("")).alias("sku_id"))
    named = F.col("user_id").isNotNull() & F.col("sku_id").isNotNull()
    return lines.join(buyer, "order_id").where(named).select("user_id", "sku_id").distinct()


def neighbours(bought: DataFrame, limit: int = NEIGHBOURS) -> DataFrame:
    """(sku_id, near): up to ``limit`` most similar products of each, as (sku_id, similarity) structs.

    Equal similarities go to the smaller product id.
    """
    each = bought.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = basket_pairs(bought.withColumnRenamed("user_id", "order_id")).groupBy("sku_a", "sku_b").agg(
        F.count(F.lit(1)).cast("double").alias("both"))
    sized = (pairs.join(each.select(F.col("sku_id").alias("sku_a"), F.col("n").alias("n_a")), "sku_a")
             .join(each.select(F.col("sku_id").alias("sku_b"), F.col("n").alias("n_b")), "sku_b"))
    ways = [F.struct(F.col(a).alias("sku_id"), F.col(b).alias("other"), F.col(n).alias("n_other"))
            for a, b, n in [("sku_a", "sku_b", "n_b"), ("sku_b", "sku_a", "n_a")]]
    similarity = F.col("both") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))
    directed = sized.select("both", similarity.alias("similarity"), F.inline(F.array(*ways)))
    # For one product, both * both / n_other sorts like the similarity, and equal shares give equal values.
    nearest = Window.partitionBy("sku_id").orderBy((F.col("both") * F.col("both") / F.col("n_other")).desc(), "other")
    kept = directed.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= limit)
    return kept.groupBy("sku_id").agg(F.collect_list(F.struct("other", F.col("similarity").cast(_SHARE).alias("similarity"))).alias("near"))


def recommend(bought: DataFrame, limit: int = OFFERS, near: int = NEIGHBOURS) -> DataFrame:
    """(user_id, rank, sku_id, score): each account's ``limit`` best products that it has not bought.

    The score sums the similarities to the bought products that have the offered one as neighbour.
    """
    bought = checkpoint(bought)
    near_type = f"array<struct<other:string,similarity:{_SHARE}>>"
    offered = bought.join(neighbours(bought, near), "sku_id").select("user_id", F.col("near").cast(near_type), F.lit(False).alias("owned"))
    itself = F.array(F.struct(F.col("sku_id").alias("other"), F.lit(None).alias("similarity"))).cast(near_type).alias("near")
    owned = bought.select("user_id", itself, F.lit(True).alias("owned"))
    # Whole lists go to the account's partition and are opened there, so their products are not shuffled one by one.
    gathered = offered.unionByName(owned).repartition("user_id").select("user_id", "owned", F.inline("near"))
    scores = (gathered.groupBy("user_id", F.col("other").alias("sku_id"))
              .agg(F.sum("similarity").cast("double").alias("score"), F.bool_or("owned").alias("owned")).where(~F.col("owned")))
    best = Window.partitionBy("user_id").orderBy(F.round("score", 10).desc(), "sku_id")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit).select(
        "user_id", "rank", "sku_id", "score")
