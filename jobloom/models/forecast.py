"""Daily posting forecasts per category. All categories are fitted at once using aggregations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from jobloom.functions.dates import valid_date
from jobloom.sources.storage import checkpoint
from jobloom.sources.tables import read_table

# Half-life of the exponentially decaying observation weights in the trend fit.
_HALF_LIFE_DAYS = 42
# Fraction of the slope retained from one forecast day to the next.
_TREND_DAMPING = 0.95
# Pseudo-count, in postings, that shrinks a category's weekly seasonality towards the global one.
_SEASONALITY_PRIOR = 500


def forecast_demand(postings: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Hold out the latest `horizon_days` and return their forecast and actual daily counts.

    The forecast is a damped linear trend multiplied by a weekday factor.
    """
    dated = postings.select("category", valid_date("posted_date").alias("day")).dropna()
    daily_counts = checkpoint(dated.groupBy("category", "day").count())
    # Index days relative to the cutoff, so the training history ends on day 0.
    cutoff_day = date_sub(daily_counts.agg(F.max("day")).scalar(), horizon_days)
    daily_counts = daily_counts.select(
        "category", datediff("day", cutoff_day).alias("t"), "count"
    )

    t = col("t")
    damped_days = (
        _TREND_DAMPING * (1 - F.pow(lit(_TREND_DAMPING), t)) / (1 - _TREND_DAMPING)
    )
    level = greatest(col("level") + col("slope") * damped_days, lit(0.0))
    history = daily_counts.filter(t <= 0)
    weekday_factors = _fit_weekday_factors(history)
    return (
        _fit_trends(history, weekday_factors)
        .withColumn("t", explode(sequence(lit(1), lit(horizon_days))))
        .withColumn("weekday", _weekday())
        .join(weekday_factors, ["category", "weekday"])
        .join(daily_counts, ["category", "t"], "left")
        .select(
            "category",
            date_add(cutoff_day, t).alias("forecast_day"),
            coalesce("count", lit(0)).alias("actual"),
            (level * col("factor")).alias("forecast"),
        )
    )


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return forecast and actual daily posting counts per category for the latest four weeks."""
    return forecast_demand(read_table(spark, tables_dir, "job_postings"))


def _weekday() -> Column:
    return pmod("t", lit(7))


def _fit_weekday_factors(history: DataFrame) -> DataFrame:
    """Estimate seven positive weekday factors per category, with a mean of 1."""
    per_weekday = (
        when(_weekday() == day, col("count")).otherwise(0) for day in range(7)
    )
    counts = array(*map(F.sum, per_weekday))
    by_category = history.groupBy("category").agg(
        counts.alias("own"), F.sum("count").alias("total")
    )
    overall = history.agg(
        struct(counts.alias("counts"), F.sum("count").alias("total"))
    ).scalar()
    prior_share = (col("common.counts")[col("weekday")] + 1) / (col("common.total") + 7)
    share = (col("count") + _SEASONALITY_PRIOR * prior_share) / (
        col("total") + _SEASONALITY_PRIOR
    )
    return (
        by_category.withColumn("common", overall)
        .select("*", posexplode("own").alias("weekday", "count"))
        .select("category", "weekday", (7 * share).alias("factor"))
    )


def _fit_trends(history: DataFrame, weekday_factors: DataFrame) -> DataFrame:
    """Fit each category's `level` on day 0 and daily `slope` by weighted least squares."""
    t = col("t").cast("double")
    factor = col("factor")
    weight = factor * F.pow(lit(2), t / _HALF_LIFE_DAYS)
    adjusted = coalesce("count", lit(0)) / factor

    def mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    slope = try_divide(
        mean(t * adjusted) - mean(t) * mean(adjusted), mean(t * t) - mean(t) ** 2
    )
    slope = coalesce(slope, lit(0.0))
    return (
        history.groupBy("category")
        .agg(explode(sequence(F.min("t"), lit(0))).alias("t"))
        .withColumn("weekday", _weekday())
        .join(weekday_factors, ["category", "weekday"])
        .join(history, ["category", "t"], "left")
        .groupBy("category")
        .agg((mean(adjusted) - slope * mean(t)).alias("level"), slope.alias("slope"))
    )
