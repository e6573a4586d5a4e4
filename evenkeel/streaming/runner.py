"""Helpers for reading a directory as a stream and processing it with foreachBatch."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from evenkeel.sources.files import child_path
from evenkeel.sources.scratch import tidy_scratch
from evenkeel.sources.sessions import rebind_to_session, clone_session

BYTES_PER_BATCH = 2**36


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new Parquet files from a directory. Each micro-batch reads at least one whole file."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(input_dir)
    )


def table_path(output_dir: str) -> str:
    """Return the path of a stream's output table."""
    return child_path(output_dir, "table")


def start(
    stream_df: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    *,
    mode: str = "append",
    interval: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint.

    ``interval`` is the processing-time trigger, such as ``"5 minutes"``. If omitted, the query processes
    all available files and stops. ``settings`` overrides the session config for this query only.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with tidy_scratch():
            write_batch(batch_df, batch_id)

    if settings:
        stream_df = rebind_to_session(
            clone_session(stream_df.sparkSession, settings), stream_df
        )
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", child_path(output_dir, "checkpoint")
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.foreachBatch(run_batch).trigger(**trigger).start()
