"""Consecutive row numbers for tables and groups of any size.

`row_number` sends a whole group to one task. This module numbers rows locally within blocks
(partitions or file splits), then computes block offsets with a window over one count per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from jobloom.functions.columns import ColumnOrName
from jobloom.operators.counting import RowCounter
from jobloom.operators.keyed import broadcast_if_small, lookup_join
from jobloom.sources.storage import checkpoint

POSITION_COLUMNS = ("_block", "_row")


def sort_and_checkpoint(
    df: DataFrame, order: Sequence[ColumnOrName], counter: RowCounter | None = None
) -> DataFrame:
    """Sort `df` globally, add the `POSITION_COLUMNS`, and checkpoint the result.

    Range partition boundaries are sampled, so the checkpoint is needed to keep them consistent
    across reads. If given, `counter` counts the rows as they are checkpointed.
    """
    positions = {"_block": spark_partition_id(), "_row": monotonically_increasing_id()}
    sorted_df = df.orderBy(*order).withColumns(positions)
    return checkpoint(counter.watch(sorted_df) if counter else sorted_df)


def number_by_position(
    df: DataFrame, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Replace the `POSITION_COLUMNS` of a checkpointed `df` with a 1-based row number per group.

    A group's rows must be contiguous within each block, as they are after sorting by the group.
    """
    blocks = df.groupBy(*by, "_block").agg(
        count("*").alias("size"), F.min("_row").alias("first_row")
    )
    rows_before = F.sum("size").over(Window.partitionBy(*by).orderBy("_block")) - col(
        "size"
    )
    offset = rows_before - col("first_row") + 1
    offsets = broadcast_if_small(
        checkpoint(blocks.select(*by, "_block", offset.alias("_shift")))
    )
    joined = lookup_join(df, offsets, [*by, "_block"], "inner")
    return joined.withColumn(output_col, col("_row") + col("_shift")).drop(
        *POSITION_COLUMNS, "_shift"
    )


def number_rows(
    df: DataFrame,
    output_col: str,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Number rows from 1 in `order` within each group, splitting large groups over many tasks."""
    return number_by_position(sort_and_checkpoint(df, [*by, *order]), output_col, by)


def running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    order: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum of `amount`, in `order` within each group."""
    sorted_df = sort_and_checkpoint(df, [*by, *order])
    totals = sorted_df.groupBy(*by, "_block").agg(F.sum(amount).alias("_total"))
    offset = F.sum("_total").over(Window.partitionBy(*by).orderBy("_block")) - col(
        "_total"
    )
    joined = lookup_join(
        sorted_df,
        totals.select(*by, "_block", offset.alias("_before")),
        [*by, "_block"],
    )
    local_sum = F.sum(amount).over(Window.partitionBy(*by, "_block").orderBy("_row"))
    return joined.withColumn(output_col, col("_before") + local_sum).drop(
        *POSITION_COLUMNS, "_before"
    )
