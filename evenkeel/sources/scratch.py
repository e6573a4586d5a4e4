"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from evenkeel.errors import InputError
from evenkeel.sources.files import get_fs_and_path

# Session config key for the output folder of built-in jobs. Defaults to the scratch folder.
RESULTS_DIR_CONF = "spark.evenkeel.results.dir"

# Paths created in the innermost ``tidy_scratch`` context, or None if no context is active.
_intermediate_paths: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "intermediates", default=None
)


def scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch folder under the checkpoint directory.

    Falls back to a temporary directory only in local mode, because executors on a cluster
    would each see a different one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise InputError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="evenkeel-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/evenkeel/{sc.applicationId}"


def new_results_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique results path under the folder set by ``RESULTS_DIR_CONF``. It is not cleaned up."""
    return _unused_path(
        spark.conf.get(RESULTS_DIR_CONF, None) or scratch_root(spark), purpose
    )


def _unused_path(folder: str, purpose: str) -> str:
    return f"{folder.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def intermediate_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path that is deleted by the enclosing ``tidy_scratch``, or otherwise on application exit."""
    path = _unused_path(scratch_root(spark), purpose)
    if (tracked_paths := _intermediate_paths.get()) is not None:
        tracked_paths.append((spark, path))
        return path
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{path}/rows"


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to the scratch folder and read it back.

    The result survives executor loss, returns the same rows on every read, and has a
    known size that Spark can use to decide whether to broadcast it.
    """
    spark = frame.sparkSession
    path = intermediate_folder(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def tidy_scratch() -> Iterator[None]:
    """Delete the intermediate tables created in a ``with`` block or decorated function when it exits.

    DataFrames are lazy, so write or collect results inside the block: a DataFrame built there
    may not be readable afterwards. Data that existed before the block is not affected.
    """
    tracked_paths = []
    token = _intermediate_paths.set(tracked_paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        for spark, path in tracked_paths:
            fs, hadoop_path = get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)
