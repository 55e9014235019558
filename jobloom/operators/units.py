"""Build and filter search units. A unit is a search for one catalogue job in one country."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    exists,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    try_mod,
)

from jobloom.functions.columns import ColumnOrName
from jobloom.functions.keys import unit_id
from jobloom.functions.text import empty_to_null, listed_names
from jobloom.operators.countries import country_list, unknown_countries
from jobloom.schemas import TAG_COLUMNS
from jobloom.sources.tables import read_table, read_tables


def collect_job_list(taxonomy: DataFrame) -> DataFrame:
    """Aggregate named jobs into one row with a `jobs` array of `category`, `keyword`, `aliases`.

    The catalogue is manually maintained and doesn't grow with the data, and its order matters.
    """
    job = struct(
        col("name").alias("category"),
        col("entry.name").alias("keyword"),
        coalesce(array_compact("entry.alternative_names"), array()).alias("aliases"),
    )
    sorted_jobs = sort_array(
        collect_list(struct("category_pos", "place", job.alias("job")))
    )
    return (
        taxonomy.select("*", posexplode("jobs").alias("place", "entry"))
        .filter(col("entry.name").isNotNull())
        .agg(sorted_jobs["job"].alias("jobs"))
    )


def catalogue_jobs(taxonomy: DataFrame) -> DataFrame:
    """Return one row per job from `collect_job_list`, with its index `job_idx`."""
    jobs = collect_job_list(taxonomy).select(posexplode("jobs").alias("job_idx", "job"))
    return jobs.select(col("job_idx").cast("bigint"), "job.*")


def search_keywords(taxonomy: DataFrame) -> DataFrame:
    """Return the search keywords in file order. Aliases are counted but never searched."""
    return (
        catalogue_jobs(taxonomy)
        .withColumn("alias_count", size("aliases"))
        .drop("aliases")
    )


def build_units(taxonomy: DataFrame, country_names: Column) -> DataFrame:
    """Cross all jobs with a country array. `unit_idx` starts at 0, with country varying fastest."""
    jobs = catalogue_jobs(taxonomy).withColumn("countries", country_names)
    return jobs.select(
        "*", posexplode("countries").alias("country_pos", "country")
    ).select(
        unit_index().alias("unit_idx"),
        unit_id().alias("unit_id"),
        *TAG_COLUMNS,
        "job_idx",
    )


def unit_index() -> Column:
    """Compute a unit's index in its matrix from `job_idx`, `countries` and `country_pos`."""
    return col("job_idx").cast("bigint") * size("countries") + col("country_pos")


def assign_slice(device_count: Column | int) -> Column:
    """Assign a 1-based slice number to each row, round-robin by `unit_idx`."""
    return (try_mod("unit_idx", lit(device_count)) + 1).cast("int")


def distinct_units(units: DataFrame) -> DataFrame:
    """Deduplicate well-formed units by `unit_id`, keeping the lowest `job_idx`."""
    well_formed = units.filter(size(split("unit_id", r"\|")) == len(TAG_COLUMNS))
    return well_formed.groupBy("unit_id").agg(F.min("job_idx").alias("job_idx"))


def known_units(taxonomy: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the `distinct_units` for the whole catalogue across all countries."""
    return distinct_units(build_units(taxonomy, country_list(countries, full=True)))


def is_selected(
    tag: ColumnOrName, selection: Column, substring: bool = False
) -> Column:
    """Check whether a tag matches a name in a comma-separated selection, ignoring case.

    With `substring`, the tag only needs to contain the name. An empty selection matches all tags.
    """
    names, tag = listed_names(selection), lower(tag)
    is_match = exists(
        names, lambda name: tag.contains(name) if substring else tag == name
    )
    return empty_to_null(selection).isNull() | is_match


def filter_slice(
    df: DataFrame,
    countries: str | None = None,
    categories: str | None = None,
    substring: bool = False,
) -> DataFrame:
    """Filter units or postings to those whose country and category are both selected."""
    return df.filter(in_slice(countries, categories, substring))


def in_slice(
    countries: str | None, categories: str | None, substring: bool = False
) -> Column:
    """Build the predicate used by `filter_slice`."""
    country_matches = is_selected("country", lit(countries or ""), substring)
    return country_matches & is_selected("category", lit(categories or ""), substring)


@dataclass(frozen=True)
class Selection:
    """The searches that a run covers: named countries and categories, or slice N of M.

    With `substring`, a name selects every country or category that contains it.
    """

    countries: str | None = None
    categories: str | None = None
    device_no: int | None = None
    device_count: int | None = None
    full_countries: bool = False
    substring: bool = False

    def __post_init__(self) -> None:
        if (self.device_no is None) != (self.device_count is None):
            raise ValueError("Give both device_no and device_count, or neither.")
        if self.device_no is not None and self.countries:
            raise ValueError(
                "A split covers a standard country list; it can't name countries."
            )
        if self.device_no is not None and not 1 <= self.device_no <= self.device_count:
            raise ValueError(
                f"There is no slice {self.device_no} of {self.device_count}."
            )

    @property
    def device_id(self) -> str | None:
        """The default device ID for the slice, or None if no slice is selected."""
        return None if self.device_no is None else f"dev{self.device_no}"

    def matrix(self, taxonomy: DataFrame, countries: DataFrame) -> DataFrame:
        """Return all units in the selected countries, with an `owned` flag.

        Raises ValueError for an unknown country name, unless `substring` is set.
        """
        requires_exact_match = self.countries and not self.substring
        if requires_exact_match and (
            unknown := unknown_countries(self.countries, countries)
        ):
            raise ValueError(f"Unknown countries: {', '.join(unknown)}")
        use_full_list = self.full_countries or bool(self.countries)
        units = build_units(taxonomy, country_list(countries, use_full_list))
        is_owned = in_slice(None, self.categories, self.substring)
        if self.device_no is not None:
            is_owned &= assign_slice(self.device_count) == self.device_no
        return filter_slice(units, self.countries, None, self.substring).withColumn(
            "owned", is_owned
        )

    def units(self, taxonomy: DataFrame, countries: DataFrame) -> DataFrame:
        """Return the rows of `matrix` that are flagged as `owned`."""
        return self.matrix(taxonomy, countries).filter("owned").drop("owned")


ALL_UNITS = Selection(full_countries=True)


def unit_matrix(
    spark: SparkSession, tables_dir: str, device_count: int = 4
) -> DataFrame:
    """Build the search units for the default and full country lists, each split across devices."""
    taxonomy, countries = read_tables(spark, tables_dir, "taxonomy", "countries")
    default_units, full_units = (
        build_units(taxonomy, country_list(countries, full=scope == "full")).select(
            lit(scope).alias("scope"),
            "unit_idx",
            "unit_id",
            *TAG_COLUMNS,
            assign_slice(device_count).alias("device_no"),
        )
        for scope in ("default", "full")
    )
    return default_units.unionByName(full_units)


def posting_slice_filter(
    spark: SparkSession,
    tables_dir: str,
    countries: str = "germany, CANADA, united",
    categories: str = "application building, Analytics",
) -> DataFrame:
    """Filter postings by country and category substrings; flag exact matches as `whole_match`."""
    postings = read_table(spark, tables_dir, "job_postings")
    return filter_slice(postings, countries, categories, substring=True).select(
        "job_url",
        *TAG_COLUMNS,
        "job_title",
        in_slice(countries, categories).alias("whole_match"),
    )
