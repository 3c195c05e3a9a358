"""Helpers for adding computed columns to a DataFrame of texts, regardless of its other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate bytes of text that NumPy processes at a time. This bounds task memory and suits the CPU cache.
SLICE_SIZE = 2**19


def text_of(column: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def slice_by_size(sizes: pa.Array) -> Iterator[slice]:
    """Group consecutive rows into slices whose sizes total about ``SLICE_SIZE``. Rows are never split."""
    sizes = sizes.fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_SIZE
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def unused_column_name(df: DataFrame) -> str:
    """Return a name longer than every existing column name, so that it cannot collide."""
    return "_" * (1 + max(map(len, df.columns)))


def with_fields(df: DataFrame, struct_col: Column, names: Iterable[str]) -> DataFrame:
    """Expand ``struct_col`` into top-level columns, replacing any existing columns listed in ``names``."""
    temp_col = unused_column_name(df)
    # The generator blocks predicate pushdown, so a downstream filter does not evaluate the struct a second time.
    exploded = df.select("*", explode(array(struct_col)).alias(temp_col))
    return exploded.drop(*names).select("*", f"{temp_col}.*").drop(temp_col)


def compute_struct(
    inputs: Sequence[Column], schema_ddl: str, compute: Callable[..., Iterable]
) -> Column:
    """Run ``compute`` in an Arrow UDF and return a struct column with the schema ``schema_ddl``.

    ``compute`` receives a slice of each input, sized by the first input, and returns one array per field.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    @arrow_udf(schema)
    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_nested(batch.type[0].type)
                else pc.binary_length
            )
            for row_slice in slice_by_size(length_fn(batch.field(0))):
                columns = zip(
                    compute(*batch[row_slice].flatten()), arrow_fields, strict=True
                )
                arrays = [pa.array(column, field.type) for column, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    return compute_batches(
        struct(*(column.alias(f"input_{i}") for i, column in enumerate(inputs)))
    )


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    schema_ddl: str,
    compute: Callable[..., Iterable],
) -> DataFrame:
    """Add the fields from ``compute_struct`` as columns. Only ``inputs`` are sent to the Python workers."""
    return with_fields(
        df,
        compute_struct(inputs, schema_ddl, compute),
        StructType.fromDDL(schema_ddl).names,
    )
