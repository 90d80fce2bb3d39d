"""Parquet tables with atomic writes, so failed jobs can be retried safely.

Each write is staged under a hidden name and committed by renaming it to a numbered subfolder.
Readers therefore never see partial writes, and writes with the same number are idempotent.
A table supports one writer at a time and requires a file system with atomic folder renames.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tillroll.operators.keys import get_first_per_key, build_null_safe_condition
from tillroll.schemas import without_length_limits
from tillroll.sources.folders import Draft, Folder

SCHEMA_FILE = "_schema.json"


class SchemaMismatch(ValueError):
    """Raised when a DataFrame's schema doesn't match the target's declared schema."""


def validate_schema(actual: StructType, expected: StructType, target: str) -> None:
    """Raise `SchemaMismatch` unless both schemas have the same column names and types, in any order."""
    actual_cols, expected_cols = (
        {
            f"{field.name} {field.dataType.simpleString()}"
            for field in without_length_limits(schema)
        }
        for schema in (actual, expected)
    )
    if actual_cols != expected_cols:
        raise SchemaMismatch(
            f"{target}: missing {sorted(expected_cols - actual_cols)}, undeclared {sorted(actual_cols - expected_cols)}"
        )


class _Table:
    """Base class for tables with a declared schema and a sequence of numbered commits."""

    counter = "version"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._schema is not None or self.folder.exists(SCHEMA_FILE)

    def create(self, schema: StructType) -> None:
        """Create the table with the given schema if it doesn't exist."""
        if not self.exists():
            self.folder.write_text(SCHEMA_FILE, schema.json())
            self._schema = schema

    @property
    def schema(self) -> StructType:
        """The table's declared schema."""
        if self._schema is None:
            self._schema = StructType.fromJson(
                json.loads(self.folder.read_text(SCHEMA_FILE))
            )
        return self._schema

    def numbers(self) -> list[int]:
        """Return the commit numbers in ascending order."""
        prefix = f"{self.counter}="
        names = self.folder.names()
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def last_number(self) -> int:
        """Return the highest commit number, or -1 if there are no commits."""
        return max(self.numbers(), default=-1)

    def _name(self, commit_number: int) -> str:
        return f"{self.counter}={commit_number}"

    def _write(
        self, df: DataFrame, commit_number: int | None, partition_by: Sequence[str] = ()
    ) -> Draft | None:
        self.create(df.schema)
        validate_schema(df.schema, self.schema, self.folder.path)
        subfolder = self._name(
            self.last_number() + 1 if commit_number is None else commit_number
        )
        if self.folder.exists(subfolder):
            return None
        draft = self.folder.write_draft(df.write.partitionBy(*partition_by))
        draft.publish_as(subfolder)
        return draft

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(
            without_length_limits(self.schema).add(self.counter, LongType())
        )

    def _read(self, subfolders: Sequence[str]) -> DataFrame:
        reader = self._reader().option("basePath", self.folder.path)
        return reader.parquet(*(self.folder / name for name in subfolders)).select(
            *self.schema.names, self.counter
        )


class BatchTable(_Table):
    """An append-only table with a subfolder per batch."""

    counter = "batch_id"

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch, using the next batch ID by default. Skip the write if the batch already exists."""
        self._write(df, batch_id)

    def read(self) -> DataFrame:
        """Read all rows, including their `batch_id`."""
        return self._reader().parquet(self.folder.path)

    def batch(self, batch_id: int) -> DataFrame | None:
        """Read one batch, or return None if it hasn't been written."""
        subfolder = self._name(batch_id)
        return (
            self._read([subfolder]).drop(self.counter)
            if self.folder.exists(subfolder)
            else None
        )

    def stream(self) -> DataFrame:
        """Read the table as a stream of complete batches."""
        reader = self.spark.readStream.schema(without_length_limits(self.schema))
        return reader.option("recursiveFileLookup", True).parquet(self.folder.path)


class SnapshotTable(_Table):
    """A table that is fully replaced on each write; the highest version is the current snapshot."""

    # Retain superseded versions, as slow readers may still be scanning them.
    KEPT_VERSIONS = 20

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._own_versions: list[Draft] = []

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Publish a new snapshot, and expire old snapshots published by this instance."""
        if snapshot := self._write(df, version, partition_by):
            self._own_versions.append(snapshot)
        while len(self._own_versions) > self.KEPT_VERSIONS:
            self._own_versions.pop(0).discard()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the latest one with a version lower than `before`."""
        versions = [
            version for version in self.numbers() if before is None or version < before
        ]
        return self._read([self._name(version) for version in versions[-1:]]).drop(
            self.counter
        )


class PartitionedTable(_Table):
    """A table partitioned by one column, whose partitions can be overwritten individually."""

    def __init__(self, spark: SparkSession, path: str, partition_column: str):
        super().__init__(spark, path)
        self.column = partition_column

    def replace_partitions(self, df: DataFrame) -> None:
        """Atomically overwrite the partitions present in `df`, leaving the others unchanged."""
        # Rebalancing splits a large partition across tasks and writes a small one as a single file.
        self._write(df.hint("rebalance", self.column), None, [self.column])

    def read(self) -> DataFrame:
        """Read the latest version of each partition, including its `version` column."""
        latest_paths = {
            partition: f"{version}/{partition}"
            for version in map(self._name, self.numbers())
            for partition in self.folder.names(version)
            if partition.startswith(f"{self.column}=")
        }
        return self._read(list(latest_paths.values()))


class KeyedTable:
    """A merge-on-read table with one current row per key.

    An upsert writes only the changed rows, so its cost doesn't grow with the table. Reads merge
    the changes with the latest base snapshot. Compaction rewrites it after `compact_after` upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        compact_after: int = 50,
    ):
        self.key = list(key)
        self.compact_after = compact_after
        self._base = SnapshotTable(spark, f"{path}/base")
        self._changes = BatchTable(spark, f"{path}/changes")

    def create(self, schema: StructType) -> None:
        """Create the table with the given schema if it doesn't exist."""
        self._changes.create(schema)

    def last_number(self) -> int:
        """Return the highest applied batch ID, or -1 if there is none."""
        return max(self._base.last_number(), self._changes.last_number())

    def seed(self, df: DataFrame) -> None:
        """Write `df` as batch 0 if the table has never been written. Keys in `df` must be unique."""
        self.create(df.schema)
        if self.last_number() < 0:
            self._base.replace(df, 0)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Update rows with matching keys and insert the rest. Keys in `df` must be unique."""
        batch_id = self.last_number() + 1 if batch_id is None else batch_id
        self._changes.append(df, batch_id)
        if batch_id - self._base.last_number() >= self.compact_after:
            self._base.replace(self.read(), self.last_number())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        base_version = self._base.last_number()
        pending_ids = [
            batch_id for batch_id in self._changes.numbers() if batch_id > base_version
        ]
        changes = self._changes.read().filter(f"batch_id > {base_version}")
        # Keys are unique within a batch, so a single batch needs no deduplication.
        latest = (
            changes
            if len(pending_ids) < 2
            else get_first_per_key(changes, self.key, F.desc("batch_id"))
        )
        latest = latest.drop("batch_id")
        if base_version < 0:
            return latest
        base = self._base.read()
        if not pending_ids:
            return base
        return base.join(
            changes, build_null_safe_condition(base, changes, self.key), "left_anti"
        ).unionByName(latest)
