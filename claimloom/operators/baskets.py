"""Market basket analysis: item co-occurrence counts and lift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, explode, posexplode

from claimloom.operators.balancing import skew_join
from claimloom.session import store, get_task_count

PAIRS_PER_TASK = 200_000


def count_co_occurrences(df: DataFrame, items_column: str) -> DataFrame:
    """Return joint and per-item basket counts and ``lift`` for each pair ``item_a`` < ``item_b``.

    `items_column` must hold sorted arrays of distinct items. Identical baskets are expanded only
    once. Each basket is exploded to one row per leading item and repartitioned before pairs are
    generated, so a very large basket does not end up in a single task.
    """
    baskets = store(
        df.groupBy(df[items_column].alias("items")).agg(count("*").alias("weight"))
    ).frame
    basket_size = array_size("items")
    baskets = baskets.filter(basket_size > 0)
    totals = baskets.agg(
        F.sum("weight").alias("baskets"),
        F.sum(F.pow(basket_size, 2) / 2).alias("pairs"),
    )
    total_baskets, estimated_pairs = totals.fillna(0).first()
    exploded = baskets.select(
        "weight", "items", posexplode("items").alias("place", "item_a")
    )
    item_counts = store(exploded.groupBy("item_a").agg(F.sum("weight").alias("with_a")))

    remaining_items = F.slice("items", col("place") + 2, array_size("items"))
    pairs = (
        exploded.select("weight", "item_a", remaining_items.alias("later"))
        .repartition(get_task_count(df.sparkSession, estimated_pairs / PAIRS_PER_TASK))
        .select("weight", "item_a", explode("later").alias("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("with_both"))
    )
    pairs = skew_join(pairs, item_counts, ["item_a"], "left")
    item_b_counts = item_counts.view(lambda counts: counts.toDF("item_b", "with_b"))
    pairs = skew_join(pairs, item_b_counts, ["item_b"], "left")
    count_product = col("with_a").cast("double") * col("with_b")
    return pairs.withColumn(
        "lift", col("with_both") * float(total_baskets) / count_product
    )
