"""General helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    pmod,
    sha2,
    struct,
    to_json,
    try_element_at,
    unhex,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream steps reuse its value.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark
    never does this with the output of a generator.
    """
    return explode(array(expression))


def translate_values(value: ColumnOrName, mapping: dict) -> Column:
    """Look up a value in a small literal map, returning null if the key is missing."""
    entries = [lit(item) for entry in mapping.items() for item in entry]
    return try_element_at(create_map(*entries), as_column(value))


def floor_to(number: ColumnOrName, step: int) -> Column:
    """Round an integer toward negative infinity to a multiple of `step`."""
    return as_column(number) - pmod(number, lit(step))


def share_where(condition: ColumnOrName) -> Column:
    """Aggregate function: return the fraction of rows in a group that satisfy `condition`."""
    return count_if(condition) / count("*")


def digest(*values: ColumnOrName) -> Column:
    """Compute a SHA-256 digest to replace long values that are only compared for equality."""
    fields = (as_column(value).alias(f"v{index}") for index, value in enumerate(values))
    return unhex(sha2(to_json(struct(*fields)), 256))
