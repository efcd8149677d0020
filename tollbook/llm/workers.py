"""Arrow UDF helpers for processing text on executors with bounded memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tollbook.sources.shipping import ship_package

# Bytes processed at a time from a batch (slice) and from a single string or file (block).
SLICE_BYTES = 6 << 20
BLOCK_BYTES = 1 << 20


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Slice a string or binary array into about `SLICE_BYTES` each, not counting the last value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    _, starts = np.unique((sizes.cumsum() - sizes) // SLICE_BYTES, return_index=True)
    return map(slice, starts, [*starts[1:], len(values)])


def apply_batch_udf(
    spark: SparkSession, func: Callable, return_type: str, *exprs: str
) -> Column:
    """Apply `func` as a UDF that maps one Arrow array per SQL expression to a `return_type` array.

    The first expression must be string or binary; its byte size determines how batches are sliced.
    """
    ship_package(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in iter_slices(arrays[0]):
                yield func(*(values[row_slice] for values in arrays))
        # Release memory, since this worker may stay idle while other stages need it.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)(F.struct(*map(F.expr, exprs)))


def apply_row_udf(
    spark: SparkSession, func: Callable, return_type: str, *exprs: str
) -> Column:
    """Like `apply_batch_udf`, but call `func` once per row with Python values."""
    arrow_type = arrow_schema(f"result {return_type}").field(0).type

    def map_rows(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            [*map(func, *(values.to_pylist() for values in arrays))], arrow_type
        )

    return apply_batch_udf(spark, map_rows, return_type, *exprs)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))
