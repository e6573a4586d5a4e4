"""Helpers for running this package's Python code in Spark tasks, in batches of bounded size."""

import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Limits peak memory: Spark sends tens of megabytes per batch, and intermediate arrays are many times larger.
SLICE_SIZE = 2**21

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's source to the executors once per application, so they don't need it installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    # Spark serves added files to all executors, even those that start later, and deletes this directory on shutdown.
    package = Path(__file__).parents[1]
    archive = Path(SparkFiles.getRootDirectory(), f"library-{uuid.uuid4().hex}.zip")
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    spark.sparkContext.addPyFile(archive.as_uri())
    _shipped_contexts.add(spark.sparkContext)


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split an array of strings or lists into slices of about ``size`` bytes or items, never splitting a value."""
    lengths = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )(values)
    slice_ids = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // size
    boundaries = (np.flatnonzero(np.diff(slice_ids)) + 1).tolist()
    return map(slice, [0, *boundaries], [*boundaries, len(values)])


def map_column(
    spark: SparkSession,
    column: Column,
    function: Callable[[pa.Array], Iterable],
    result_type: pa.DataType,
) -> Column:
    """Apply a function to a string or list column as an Arrow UDF, in chunks from ``iter_slices``.

    The function must return one result per value. Other columns stay in the JVM. The UDF is marked nondeterministic
    only to stop the optimizer from re-evaluating it in every filter on its result.
    """
    ship_library(spark)

    def map_batch(values: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                pa.array(function(values[chunk]), result_type)
                for chunk in iter_slices(values)
            ]
        )
        # Python workers are reused across tasks and would otherwise retain the memory of their largest batch.
        pa.default_memory_pool().release_unused()
        return results

    return F.arrow_udf(map_batch, from_arrow_type(result_type)).asNondeterministic()(
        column
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of about ``target_rows`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)
