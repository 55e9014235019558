"""Helpers to compute columns in size-bounded Arrow batches and cache objects per Python worker."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobloom.functions.columns import ColumnOrName
from jobloom.llm.arrays import Batches, slices_by_size


class WorkerCache:
    """Lazily call `factory(*arguments)` once per worker and cache the result across its tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable, *arguments: object
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def __call__(self):
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def derive_columns(
    df: DataFrame,
    passthrough_cols: Sequence[ColumnOrName],
    input_col: Column,
    compute: Callable[[pa.Array], list],
    schema: str,
    batch_size: int,
) -> DataFrame:
    """Return `passthrough_cols` plus the `schema` columns that `compute` derives from `input_col`.

    Each call to `compute` receives about `batch_size` bytes or list items, or one oversized value.
    Unlike an Arrow UDF, its memory use therefore doesn't depend on the rows per Spark batch.
    """
    output_schema = StructType(
        [*df.select(*passthrough_cols).schema, *StructType.fromDDL(schema)]
    )
    inputs = df.select(*passthrough_cols, input_col).toDF(
        *(f"c{i}" for i in range(len(passthrough_cols) + 1))
    )

    def append_columns(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_size(
                _value_sizes(batch.columns[-1]), batch_size
            ):
                *passthrough_arrays, values = batch[row_slice].columns
                yield pa.record_batch(
                    [*passthrough_arrays, *compute(values)], output_schema.names
                )
                # Arrow and NumPy use separate allocators, so their peak memory usage would
                # otherwise add up.
                pa.default_memory_pool().release_unused()

    return inputs.mapInArrow(append_columns, output_schema)


def add_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], list],
    schema: str,
    batch_size: int,
) -> DataFrame:
    """Append columns using `derive_columns`, replacing any existing columns of the same name."""
    passthrough_cols = df.drop(*StructType.fromDDL(schema).names).columns
    return derive_columns(
        df, list(map(quoted, passthrough_cols)), input_col, compute, schema, batch_size
    )


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def _value_sizes(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()
