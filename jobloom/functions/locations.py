"""Parsing of free-text locations such as `Lyon, Auvergne (Hybrid)`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
)

from jobloom.functions.columns import ColumnOrName
from jobloom.functions.text import empty_to_null, fold, strip

_WORKPLACE_SUFFIX = r"\((On-site|Remote|Hybrid)\)\z"


def workplace(location: ColumnOrName) -> Column:
    """Extract a parenthesized 'On-site', 'Remote' or 'Hybrid' suffix; null if there is none."""
    return empty_to_null(regexp_extract(strip(location), _WORKPLACE_SUFFIX, 1))


def town(location: ColumnOrName, country: ColumnOrName) -> Column:
    """Extract the location's first component in lowercase; null if empty or the country name."""
    without_suffix = regexp_replace(strip(location), _WORKPLACE_SUFFIX, "")
    return nullif(
        empty_to_null(fold(substring_index(without_suffix, ",", 1))), fold(country)
    )
