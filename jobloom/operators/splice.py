"""Merge a small batch of rows into a large sorted table without shuffling it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    collect_list,
    concat,
    inline,
    isnotnull,
    monotonically_increasing_id,
    struct,
    when,
)


def merge_sorted(
    existing: DataFrame, new_rows: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Merge all rows of both inputs, assigning `POSITION_COLUMNS` that follow `order`.

    `existing` must be a non-empty checkpointed scan whose positions already follow `order`, so
    each block is a key range within one partition. The caller must check that `new_rows` fits the
    broadcast limit. Each new row is joined to an anchor, the first row of the block covering its
    key, and the result is sorted within partitions.
    """
    key = struct(*order).alias("key")
    row = struct(*new_rows.columns).alias("row")
    block_starts = existing.groupBy("_block").agg(
        F.min(key).alias("key"), F.min("_row").alias("first_row")
    )
    combined = block_starts.drop("_block").unionByName(
        new_rows.select(key, row), allowMissingColumns=True
    )
    # These unpartitioned windows only process one row per block plus the new rows.
    block_start = when(isnotnull("first_row"), struct("key", "first_row"))
    anchor = coalesce(
        F.max(block_start).over(Window.orderBy("key")),
        F.min(block_start).over(Window.orderBy()),
    )
    assigned = combined.withColumn("_row", anchor["first_row"]).filter(isnotnull("row"))
    inserts = assigned.groupBy("_row").agg(collect_list("row").alias("guests"))

    with_inserts = concat(array(row), coalesce("guests", array()))
    merged = existing.join(broadcast(inserts), "_row", "left").select(
        "_block", inline(with_inserts)
    )
    sorted_df = merged.sortWithinPartitions("_block", *order)
    return sorted_df.select(
        *new_rows.columns, "_block", monotonically_increasing_id().alias("_row")
    )
