"""Frequent itemset mining across many groups, with a support threshold per group."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, posexplode, size

from jobloom.operators.keyed import lookup_join
from jobloom.sources.storage import checkpoint


def frequent_itemsets(
    baskets: DataFrame,
    by: Sequence[str],
    items_col: str,
    min_count: int,
    min_support: float,
) -> DataFrame:
    """Return every frequent `itemset` of any size per group, with its `count` and `support`.

    `items_col` must be a sorted array without duplicates. Each pass extends only the frequent
    itemsets, by one item later in the sort order. Baskets with the same remaining items are counted
    together, as in FP-growth. MLlib's version would need a separate run for each group's threshold.
    """
    basket_counts = checkpoint(
        baskets.groupBy(*by, col(items_col).alias("rest")).count()
    )
    totals = basket_counts.groupBy(*by).agg(F.sum("count").alias("baskets"))
    seeds = lookup_join(basket_counts, totals, by, "inner").withColumn(
        "itemset", F.slice("rest", 1, 0)
    )

    results = []
    candidates = _extend_itemsets(seeds, by)
    while not results or not candidates.isEmpty():
        frequent = (
            candidates.groupBy(*by, "itemset", "baskets")
            .agg(F.sum("count").alias("count"))
            .select(
                *by,
                "itemset",
                "count",
                (col("count") / col("baskets")).alias("support"),
            )
            .filter((col("count") >= min_count) & (col("support") >= min_support))
        )
        results.append(frequent)
        candidates = _extend_itemsets(
            lookup_join(candidates, frequent, [*by, "itemset"], "left_semi"), by
        )
    return reduce(DataFrame.unionByName, results)


def _extend_itemsets(itemsets: DataFrame, by: Sequence[str]) -> DataFrame:
    extended = itemsets.select("*", posexplode("rest").alias("place", "item")).groupBy(
        *by,
        "baskets",
        array_append("itemset", col("item")).alias("itemset"),
        F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
    )
    return checkpoint(extended.agg(F.sum("count").alias("count")))
