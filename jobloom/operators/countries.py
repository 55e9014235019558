"""Normalization of free-text country names and selections against the canonical list."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_except,
    assert_true,
    col,
    collect_list,
    collect_set,
    format_string,
    lit,
    lower,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from jobloom.functions.text import fold, is_blank, listed_names
from jobloom.operators.keyed import first_per_key, lookup_join
from jobloom.sources.tables import read_tables


def match_country(df: DataFrame, name_col: str, countries: DataFrame) -> DataFrame:
    """Left join `countries` on the name in `name_col`, ignoring case and surrounding whitespace.

    Aliases and ISO codes don't match. Unmatched rows get nulls.
    """
    country_lookup = first_per_key(
        countries.withColumn("_spelling", lower("country")), ["_spelling"], ["country"]
    )
    keyed = df.withColumn("_spelling", when(~is_blank(name_col), fold(name_col)))
    return lookup_join(keyed, country_lookup, ["_spelling"]).drop("_spelling")


def normalize_countries(
    df: DataFrame, countries: DataFrame, strict: bool = False
) -> DataFrame:
    """Normalize `country`, keeping the original in `country_raw` and the match result in `status`.

    With `strict`, a blank or unknown name fails the job instead of becoming null.
    """
    raw = col("country_raw")
    country = col("country")
    renamed = df.withColumnRenamed("country", "country_raw")
    matched = match_country(renamed, "country_raw", countries.select("country"))
    if strict:
        error_message = format_string("Blank or unknown country: '%s'", raw)
        matched = matched.filter(
            assert_true(country.isNotNull(), error_message).isNull()
        )
    status = (
        when(is_blank(raw), "missing")
        .when(country.isNull(), "unknown")
        .when(country == raw, "exact")
        .otherwise("respelled")
    )
    return matched.withColumn("status", status)


def country_list(countries: DataFrame, full: bool) -> Column:
    """Return a scalar subquery for an array of country names.

    With `full`, it holds all countries sorted by name; otherwise, the defaults by `default_pos`.
    """
    if full:
        return countries.agg(sort_array(collect_list("country"))).scalar()
    defaults = sort_array(collect_list(struct("default_pos", "country")))["country"]
    return countries.filter(col("default_pos").isNotNull()).agg(defaults).scalar()


def unknown_countries(selection: str, countries: DataFrame) -> list[str]:
    """Return the names in a comma-separated selection that don't match a known country."""
    known_names = collect_list(lower("country"))
    return countries.agg(
        array_except(listed_names(lit(selection)), known_names)
    ).first()[0]


def resolve_countries(requests: DataFrame, countries: DataFrame) -> DataFrame:
    """Resolve each distinct request's selection into `countries` and `unknown_countries` arrays.

    A request's `countries_spec` is expanded preserving order and duplicates. If it is null or
    empty, the `full_countries` flag chooses between the full list and the defaults.
    """
    exploded = requests.select(
        "*", posexplode_outer(listed_names("countries_spec")).alias("place", "piece")
    )
    matched = match_country(exploded, "piece", countries.select("country"))
    resolved = matched.groupBy(*requests.columns).agg(
        sort_array(collect_list(struct("place", "country")))["country"].alias(
            "countries"
        ),
        sort_array(collect_set(when(col("country").isNull(), col("piece")))).alias(
            "unknown_countries"
        ),
    )
    return resolved.withColumn(
        "countries",
        when(col("countries_spec") != "", array_compact("countries"))
        .when(col("full_countries"), country_list(countries, full=True))
        .otherwise(country_list(countries, full=False)),
    )


def country_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize every posting's country to its canonical name, flagging unmatched values."""
    postings, countries = read_tables(spark, tables_dir, "job_postings", "countries")
    return normalize_countries(postings.select("job_url", "country"), countries)
