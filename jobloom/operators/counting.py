"""Row counts collected as observed metrics during a write, avoiding a separate scan."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, count_if, lit


class RowCounter:
    """Count the total `rows` processed by one action, and those matching each named condition.

    Call `watch` in the action's final stage. Only there does Spark count a retried task exactly
    once, and a downstream sort would read the rows a second time to sample them.
    """

    def __init__(self, **conditions: Column) -> None:
        self._observation = Observation()
        self._counts = [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]

    def watch(self, df: DataFrame) -> DataFrame:
        """Return `df` with an observation that counts its rows during the first action."""
        return df.observe(self._observation, count(lit(1)).alias("rows"), *self._counts)

    def __getitem__(self, name: str) -> int:
        """Return the named count, blocking until the action has completed."""
        return self._observation.get.get(name, 0)
