"""A forward as-of join that uses a union and a window to avoid row explosion on hot keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, when

from jobloom.functions.columns import floor_to


def asof_join_forward(
    df: DataFrame, events: DataFrame, key_col: str, time_col: str, within: int
) -> DataFrame:
    """Add the struct `next`: the first event with the same join key, from 0 to `within` later.

    `time_col` must be an integer column. Ties are broken by the events' other columns.

    Time is split into buckets of length `within`, and rows and events are sorted together per key
    and bucket. A row matches either the next event in its own bucket or the first in the following
    one, so each bucket's first event is also copied into the previous bucket.
    """
    bucket = floor_to(time_col, within).alias("_period")
    event = struct(
        time_col, *(name for name in events.columns if name not in (key_col, time_col))
    )
    bucketed = events.select(key_col, bucket, event.alias("_event"))
    lookahead_events = (
        bucketed.groupBy(key_col, "_period")
        .agg(F.min("_event").alias("_event"))
        .withColumn("_period", col("_period") - within)
    )
    candidates = bucketed.unionByName(lookahead_events).withColumn(
        time_col, col("_event")[time_col]
    )
    timeline = df.select("*", bucket).unionByName(candidates, allowMissingColumns=True)

    lookahead_window = Window.partitionBy(key_col, "_period").orderBy(desc(time_col))
    next_event = col("next")
    return (
        timeline.withColumn("next", F.min("_event").over(lookahead_window))
        .filter(col("_event").isNull())
        .select(
            *df.columns,
            when(next_event[time_col] - col(time_col) <= within, next_event).alias(
                "next"
            )
        )
    )
