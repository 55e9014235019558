"""Exact quantiles per group. Unlike `percentile`, these never collect a group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    log1p,
    sequence,
    signum,
    when,
)

from jobloom.functions.columns import floor_to
from jobloom.operators.keyed import lookup_join

# Values are binned into bands about 0.4% wide, so a group spans at most a few thousand bands.
_BANDS_PER_LOG_UNIT = 256
_POSITIONS_PER_BUCKET = 4096


def histogram(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Build a cumulative histogram with one row per group and distinct non-null value.

    `copies` counts the rows with that value, `before` those with a smaller one and `total` all
    rows of the group. The cumulative count is computed within bands of values, then across bands.
    """
    band = signum(value_col) * floor(log1p(F.abs(value_col)) * _BANDS_PER_LOG_UNIT)
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(count("*").alias("copies"))
        .withColumn("_band", band.cast("bigint"))
    )
    window = Window.partitionBy(*by)
    bands = (
        counts.groupBy(*by, "_band")
        .agg(F.sum("copies").alias("size"))
        .select(
            *by,
            "_band",
            (F.sum("size").over(window.orderBy("_band")) - col("size")).alias(
                "before_band"
            ),
            F.sum("size").over(window).alias("total"),
        )
    )
    running_count = F.sum("copies").over(
        Window.partitionBy(*by, "_band").orderBy(value_col)
    )
    rows_before = col("before_band") + running_count - col("copies")
    return lookup_join(counts, bands, [*by, "_band"], "inner").select(
        *by, value_col, "copies", rows_before.alias("before"), "total"
    )


def quantile(value_col: str, fraction: float) -> Column:
    """Aggregate a group's `histogram` rows into a linearly interpolated quantile."""
    position = (col("total") - 1) * fraction
    low, high = (
        F.max(when(col("before") <= rank, col(value_col)))
        for rank in (floor(position), ceil(position))
    )
    return low + (high - low) * F.max(position - floor(position))


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row per group, with its `total` and a `quantile` for each named fraction."""
    quantiles = (
        quantile(value_col, fraction).alias(name)
        for name, fraction in fractions.items()
    )
    return histogram(df, by, value_col).groupBy(*by, "total").agg(*quantiles)


def lookup_values_at_positions(
    df: DataFrame, histogram_df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Join each row of `df` to the value at its zero-based `position` in a `histogram`."""
    first_pos = col("before")
    last_pos = col("before") + col("copies") - 1
    buckets = sequence(
        floor_to(first_pos, _POSITIONS_PER_BUCKET), last_pos, lit(_POSITIONS_PER_BUCKET)
    )
    ranges = histogram_df.select(
        *by,
        value_col,
        first_pos.alias("_first"),
        last_pos.alias("_last"),
        explode(buckets).alias("_bucket"),
    )
    bucketed = df.withColumn("_bucket", floor_to("position", _POSITIONS_PER_BUCKET))
    return (
        lookup_join(bucketed, ranges, [*by, "_bucket"], "inner")
        .filter(col("position").between(col("_first"), col("_last")))
        .drop("_bucket", "_first", "_last")
    )
