"""A versioned Parquet table that stays readable while being rewritten from its own data."""

import math
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenkeel.errors import InputError
from evenkeel.functions.keys import named, quote
from evenkeel.functions.paths import NULL_PARTITION
from evenkeel.operators.columns import require_unused_column_name
from evenkeel.sources.files import Journal, child_path, list_names, folder_size_bytes
from evenkeel.sources.parquet import empty_frame, partition_folders

# Each write's folder is named like a Hive-style partition, so a single scan can span many writes.
WRITE_ID_COLUMN = "write_id"
PARTS_PER_MERGE = 16
# Parts of at least this size fill a task on their own and are never compacted.
SETTLED_BYTES = 2**27


class _Part(NamedTuple):
    """A folder holding one partition's rows from a single write."""

    label: str
    folder: str
    size: int


def partition_labels(df: DataFrame, column: str) -> list[str]:
    """Return the distinct partition values in ``df``, in their stored string form."""
    label = F.coalesce(
        F.nullif(named(column).cast("string"), F.lit("")), F.lit(NULL_PARTITION)
    )
    return [row[0] for row in df.select(label).distinct().collect()]


class VersionedTable:
    """A table with atomic commits, partitioned by a single column.

    Each change writes the affected partitions to a new folder, then commits a journal record
    listing the folders of every partition. Readers see the previous version until the commit.
    Unchanged partitions are shared between versions, and files are never overwritten.
    """

    def __init__(self, spark: SparkSession, path: str, partition_column: str):
        self.spark = spark
        self.partition_column = partition_column
        self._data = child_path(path, "data")
        self._journal = Journal(spark, child_path(path, "versions"))

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._journal.latest() is not None

    def notes(self) -> dict:
        """Return the metadata that writers stored with the current version, such as job progress."""
        return (self._journal.latest() or {}).get("notes", {})

    def add_notes(self, **notes) -> None:
        """Add or update metadata on an existing table without changing its data."""
        self._journal.append(self._journal.latest() | {"notes": self.notes() | notes})

    def read(
        self, partitions: Iterable[str] | None = None, default: StructType | None = None
    ) -> DataFrame:
        """Read the current version, optionally limited to ``partitions`` (see ``partition_labels``).

        The result is a snapshot, unaffected by later commits. If no version exists, return an empty
        DataFrame with the ``default`` schema, or raise ``InputError`` if no default is given.
        """
        version = self._journal.latest()
        if version is None:
            if default is None:
                raise InputError(
                    f"no version of the table has been written to {self._data}"
                )
            return empty_frame(self.spark, default)
        requested = None if partitions is None else set(partitions)
        parts = [
            part
            for part in _parts_from_version(version)
            if requested is None or part.label in requested
        ]
        return self._scan(parts, StructType.fromJson(version["schema"]))

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[str] = (), **notes
    ) -> None:
        """Add or replace the partitions in ``df``, drop any others listed in ``partitions``, and record ``notes``."""
        new_parts = self._write(df)
        replaced = {*partitions, *(part.label for part in new_parts)}
        self._commit(
            df.schema,
            [part for part in self._parts() if part.label not in replaced] + new_parts,
            notes,
        )

    def append(self, df: DataFrame, **notes) -> None:
        """Append rows to their partitions and record ``notes``."""
        self._commit(df.schema, self._parts() + self._write(df), notes)

    def compact(self, parts_per_merge: int = PARTS_PER_MERGE) -> None:
        """Run size-tiered compaction, merging a partition's small parts once a tier has ``parts_per_merge`` of them.

        The data is unchanged. Each merge grows a part by about that factor, so a row is rewritten only a few times.
        """
        if parts_per_merge < 2:
            raise InputError("a merge needs at least two folders")
        parts = self._parts()
        size_tiers = defaultdict(list)
        for part in parts:
            if part.size < SETTLED_BYTES:
                size_tiers[
                    part.label, int(math.log(part.size + 1, parts_per_merge))
                ].append(part)
        if to_merge := {
            part
            for tier in size_tiers.values()
            if len(tier) >= parts_per_merge
            for part in tier
        }:
            schema = StructType.fromJson(self._journal.latest()["schema"])
            new_parts = self._write(
                self._scan(to_merge, schema).hint(
                    "rebalance", named(self.partition_column)
                )
            )
            self._commit(
                schema, [part for part in parts if part not in to_merge] + new_parts, {}
            )

    def unused_folders(self) -> list[str]:
        """List the partition folders not referenced by the current version, for a retention job to expire."""
        write_folders = list_names(self.spark, self._data)
        all_folders = {
            folder
            for write_folder in write_folders
            for folder in self._folders_of(write_folder).values()
        }
        unreferenced = all_folders - {part.folder for part in self._parts()}
        return [f"{self._data}/{folder}" for folder in sorted(unreferenced)]

    def _parts(self) -> list[_Part]:
        return _parts_from_version(self._journal.latest() or {})

    def _scan(self, parts: Collection[_Part], schema: StructType) -> DataFrame:
        if not parts:
            return empty_frame(self.spark, schema)
        paths = [f"{self._data}/{part.folder}" for part in sorted(parts)]
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self._data)
            .parquet(*paths)
        )
        return df.select(*map(quote, schema.names))

    def _write(self, df: DataFrame) -> list[_Part]:
        version = self._journal.latest()
        if (
            version
            and StructType.fromJson(version["schema"]).simpleString()
            != df.schema.simpleString()
        ):
            raise InputError(
                f"the columns {df.schema.simpleString()} are not those of the table in {self._data}"
            )
        require_unused_column_name(df, WRITE_ID_COLUMN)
        write_folder = f"{WRITE_ID_COLUMN}=w{uuid.uuid4().hex}"
        df.write.parquet(
            f"{self._data}/{write_folder}", partitionBy=self.partition_column
        )
        return [
            _Part(
                label, folder, folder_size_bytes(self.spark, f"{self._data}/{folder}")
            )
            for label, folder in self._folders_of(write_folder).items()
        ]

    def _commit(self, schema: StructType, parts: list[_Part], notes: dict) -> None:
        self._journal.append(
            {
                "schema": schema.jsonValue(),
                "parts": parts,
                "notes": self.notes() | notes,
            }
        )

    def _folders_of(self, write_folder: str) -> dict[str, str]:
        folder_names = partition_folders(
            self.spark, f"{self._data}/{write_folder}", self.partition_column
        )
        return {label: f"{write_folder}/{name}" for label, name in folder_names.items()}


def _parts_from_version(version: dict) -> list[_Part]:
    """Parse a version's parts. Legacy records, which predate appends, have one folder per partition and no size."""
    legacy_parts = [
        _Part(label, folder, SETTLED_BYTES)
        for label, folder in version.get("partitions", {}).items()
    ]
    return legacy_parts + [_Part(*part) for part in version.get("parts", [])]
