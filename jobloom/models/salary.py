"""Yearly pay estimation for postings without a stated salary."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    struct,
    when,
)

from jobloom.functions.salary import has_yearly_pay, midpoint
from jobloom.functions.text import word_key
from jobloom.models.features import assign_split, prefix_terms, vectorize, word_terms
from jobloom.operators.keyed import broadcast_if_small, lookup_join
from jobloom.sources.storage import checkpoint
from jobloom.sources.tables import read_table

_MARKET_KEYS = ("country", "stated_currency")

# Clip estimates to within a factor of about 20 of the market median, however many terms contribute.
_MAX_LOG_PREMIUM = 3.0


def predict_pay(postings: DataFrame) -> DataFrame:
    """Predict each posting's yearly pay, in its own currency or else its country's most common one.

    An estimate is the median for the posting's country and currency multiplied by a premium. A
    ridge regression predicts the log premium from role, employer and text features. Outliers
    several times off the median are down-weighted, as they are mostly monthly amounts or stored
    with the wrong currency.
    """
    pay_cols = {
        "actual_pay": when(has_yearly_pay(), midpoint()),
        "stated_currency": when(has_yearly_pay(), col("salary.currency")),
    }
    split = assign_split(col("actual_pay")).alias("split")
    df = vectorize(postings.withColumns(pay_cols), _pay_terms())
    df = checkpoint(df.select("job_url", split, "country", *pay_cols, "features"))
    df = lookup_join(
        df, broadcast_if_small(_compute_market_medians(df)), _MARKET_KEYS, "inner"
    )

    log_premium = log(col("actual_pay") / col("level"))
    train_df = df.filter("split = 'train'").select(
        "features",
        log_premium.alias("label"),
        (1 / (1 + log_premium**4)).alias("trust"),
    )
    pay = lit(None).cast("double")
    if not train_df.isEmpty():
        ridge = LinearRegression(
            regParam=0.002,
            weightCol="trust",
            standardization=False,
            maxIter=30,
            solver="l-bfgs",
        )
        df = ridge.fit(train_df).transform(df)
        limit = lit(_MAX_LOG_PREMIUM)
        pay = col("level") * exp(least(greatest("prediction", -limit), limit))
    return df.select(
        "job_url", "split", "currency", "actual_pay", pay.alias("predicted_pay")
    )


def salary_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the stated and predicted yearly pay for every stored posting."""
    return predict_pay(read_table(spark, tables_dir, "job_postings"))


def _pay_terms() -> Column:
    categoricals = {
        "category": "category",
        "keyword": "keyword",
        "employer": word_key("company_name"),
    }
    return concat(
        array(
            *(concat_ws(":", lit(name), value) for name, value in categoricals.items())
        ),
        prefix_terms(word_terms("job_title"), "title"),
        word_terms("description"),
    )


def _compute_market_medians(df: DataFrame) -> DataFrame:
    """Return the `currency` and median pay `level` for each country and stated currency in `df`.

    A missing currency defaults to the country's most common one. A market without training rows
    falls back to the median of the largest market in its currency, then of the largest overall.
    """
    train_pay = when(col("split") == "train", col("actual_pay"))
    markets = df.groupBy(*_MARKET_KEYS).agg(
        percentile_approx(train_pay, 0.5).alias("median"),
        count(train_pay).alias("size"),
    )
    sort_key = struct(-col("size"), "stated_currency", "median")
    largest = F.min(when(col("size") > 0, sort_key))
    stated_currency = col("stated_currency")
    country_default = when(
        stated_currency.isNull() & col("country").isNotNull(),
        largest.over(Window.partitionBy("country")),
    )
    fallback = coalesce(
        largest.over(Window.partitionBy(stated_currency)), markets.agg(largest).scalar()
    )
    level = coalesce(
        "median",
        country_default["median"],
        when(stated_currency.isNotNull(), fallback["median"]),
    )
    currency = coalesce(stated_currency, country_default["stated_currency"])
    return checkpoint(
        markets.select(*_MARKET_KEYS, currency.alias("currency"), level.alias("level"))
    )
