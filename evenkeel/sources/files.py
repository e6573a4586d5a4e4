"""Hadoop FileSystem helpers for folders and small metadata files on any storage Spark writes to."""

import hashlib
import json
import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_SAFE_NAME_PATTERN = re.compile(r"[a-z0-9][a-z0-9_]{0,99}")


def child_path(folder: str, name: str) -> str:
    """Return a path directly under ``folder`` that is unique to ``name``.

    Names can come from user-edited sheets. Unsafe names are replaced with a slug and a hash
    to prevent path traversal and name collisions.
    """
    if not _SAFE_NAME_PATTERN.fullmatch(name):
        slug = "_".join(re.findall("[a-z0-9]+", name.lower()))[:40] or "unnamed"
        name = f"{slug}-{hashlib.sha256(name.encode()).hexdigest()[:16]}"
    return f"{folder.rstrip('/')}/{name}"


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using Spark's Hadoop configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, as the catalog requires for table locations."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a small file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


class Journal:
    """An append-only log of numbered JSON files, where the latest record is the current state.

    Each record is written to a hidden temporary file and then renamed, so commits are atomic.
    Records are never modified or deleted. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._seen = 0

    def latest(self) -> dict | None:
        """Return the latest record, or None if the journal is empty."""
        number = self._last_number()
        return (
            json.loads(read_bytes(self._spark, self._path(number))) if number else None
        )

    def append(self, record: dict) -> None:
        """Commit ``record`` as the latest record."""
        temp_path = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        write_bytes(
            self._spark,
            temp_path,
            json.dumps(record, indent=1, sort_keys=True).encode(),
        )
        fs, target_path = get_fs_and_path(
            self._spark, self._path(self._last_number() + 1)
        )
        if not fs.rename(get_fs_and_path(self._spark, temp_path)[1], target_path):
            raise OSError(
                f"could not add {target_path.toString()}; is another job writing there?"
            )

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:08d}.json"

    def _last_number(self) -> int:
        """Find the last record number. Numbers are contiguous, so exponential search avoids a folder listing."""
        step = 1
        while exists(self._spark, self._path(self._seen + step)):
            self._seen += step
            step *= 2
        while step := step // 2:
            if exists(self._spark, self._path(self._seen + step)):
                self._seen += step
        return self._seen
