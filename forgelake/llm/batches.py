"""Apply vectorized functions to a single column through Arrow UDFs. The other columns never leave the JVM."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from forgelake.llm.arrays import iter_slices
from forgelake.llm.columns import with_struct_fields
from forgelake.session import struct_type


def with_computed_columns(
    df: DataFrame,
    input_column: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema` by calling `compute` on each small slice of `input_column`."""
    return with_generated_columns(
        df, input_column, lambda batch: map(compute, iter_slices(batch)), schema
    )


def with_generated_columns(
    df: DataFrame,
    input_column: Column,
    generate: Callable[[pa.Array], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema`, which `generate` yields in consecutive chunks for each Arrow batch of `input_column`."""
    return_type = struct_type(schema)
    fields = list(to_arrow_schema(return_type))

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in generate(batch):
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(columns, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return with_struct_fields(
        df, F.arrow_udf(compute_columns, return_type)(input_column), return_type.names
    )
