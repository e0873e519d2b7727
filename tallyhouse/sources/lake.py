"""Data lake storage: plain Parquet tables in raw, trusted, curated and quarantine layers.

Each table has a single writer at a time. Existing rows are replaced only after the new data has
been fully written, so a job that fails or loses executors can safely be rerun.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from itertools import batched, count, takewhile
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, when

from tallyhouse.days import ALL_DAYS, Days
from tallyhouse.operators.frames import latest, union_all
from tallyhouse.session import default_setting, run_concurrently
from tallyhouse.sources.added import (
    ADDED_STRUCT_COLUMN,
    get_added_column_names,
    pack_added_columns,
    flatten_added_columns,
)
from tallyhouse.sources.files import Location, StagingFolder
from tallyhouse.tables import TEXT, Table, to_ddl

MAX_UPDATES = 16
# IDs account for most of a table's size, and Spark's default codec compresses them poorly.
CODEC = "zstd"

_MAX_CONCURRENT_DAY_DELETES = 32
_STREAM_LOG = "_spark_metadata"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


class MissingTableError(FileNotFoundError):
    """Raised when a required table has never been written."""


class DayPartitionedTable:
    """A table partitioned by day, so each day can be read and overwritten independently.

    Added columns are preserved, and read as null in partitions written before they were added.
    Each file is sorted by `sort_columns`.
    """

    def __init__(
        self, folder: Location, table: Table, sort_columns: Sequence[str] = ()
    ):
        self.folder = folder
        self.table = table
        self._order = sort_columns
        self._spark = folder.spark
        self._pending = folder / "_pending"
        self._added_columns = folder / "_added_columns"

    def days(self) -> Days:
        """Return the days that have a partition directory, including cleared partitions."""
        return Days.of(self.folder.date_partitions(self.table.day_column))

    def read(self, days: Days = ALL_DAYS) -> DataFrame:
        """Read `days` with the declared schema, without listing files in other partitions.

        Missing partitions are treated as empty. Partitions affected by an interrupted rewrite are
        read from its staged output.
        """
        if not (pending := self._pending_rewrite()):
            return self._read_folders(days)
        staged_df, staged_days = pending
        committed_df = self._read_folders(days - staged_days)
        return committed_df.unionByName(self.table.on_days(staged_df, days))

    def write(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving all others unchanged."""
        self.settle()
        self._save(df)

    def replace(self, df: DataFrame, days: Days = ALL_DAYS) -> None:
        """Overwrite the partitions for `days` with `df`, clearing any that receive no rows.

        A row outside `days` fails the write, because it would overwrite that day's partition.
        """
        self.settle()
        self._replace(df, days)

    def rewrite(self, days: Days, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply `transform` to the existing rows for `days` and overwrite those partitions.

        Existing rows have no other copy, and a multi-partition overwrite is not atomic. If any of
        the partitions exist, the result is therefore staged and recorded in a marker file first.
        The next write completes an interrupted overwrite.
        """
        self.settle()
        if not days:
            return
        transformed_df = transform(self.read(days))
        if not self.days() & days:
            self._replace(transformed_df, days)
            return
        staging = StagingFolder(self.folder)
        staged_df = self._as_stored(self._within(transformed_df, days))
        staging.writer(staged_df).parquet((staging / "rows").path, compression=CODEC)
        self._pending.write_text(f"{staging.name} {days}")
        self.settle()
        staging.remove()

    def settle(self) -> None:
        """Commit the pending rewrite, if there is one."""
        if pending := self._pending_rewrite():
            self._replace(*pending)
            self._pending.write_text("")

    def note_added(self, column_names: Sequence[str]) -> None:
        """Register each new added column with a marker file, before its data is written."""
        for name in column_names:
            if name.lower() not in map(str.lower, self._added_names()):
                (self._added_columns / f"name={quote(name, safe='')}").write_text("")

    def _added_names(self) -> list[str]:
        markers = (
            marker.partition("=") for marker in sorted(self._added_columns.children())
        )
        return [unquote(name) for prefix, _, name in markers if prefix == "name"]

    def _scan(self, paths: Sequence[str], **options: str) -> DataFrame:
        added_names = self._added_names()
        schema = to_ddl(self.table.stored_columns | dict.fromkeys(added_names, TEXT))
        df = self._spark.read.schema(schema).options(**options).parquet(*paths)
        packed_columns = pack_added_columns(
            self.table, ((name, col(f"`{name}`")) for name in added_names)
        )
        return df.select(*self.table.stored_columns, *packed_columns)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        self.note_added(get_added_column_names(df))
        return flatten_added_columns(self.table.conform(df, ADDED_STRUCT_COLUMN))

    def _read_folders(self, days: Days) -> DataFrame:
        existing_days = self.days()
        selected_days = existing_days & days
        if not selected_days:
            return self.table.empty(self._spark)
        # Streaming output is committed via the sink's metadata log, which Spark finds at the root.
        if selected_days == existing_days or (self.folder / _STREAM_LOG).exists():
            paths, options = [self.folder.path], {}
        else:
            paths = [self._day_folder(day).path for day in selected_days]
            options = {"basePath": self.folder.path}
        parallelism = self._spark.sparkContext.defaultParallelism
        with default_setting(self._spark, _LISTING_PARALLELISM_KEY, str(parallelism)):
            return self._scan(paths, **options).where(
                days.covers(self.table.day_column)
            )

    def _pending_rewrite(self) -> tuple[DataFrame, Days] | None:
        staging_name, _, days = self._pending.read_text().partition(" ")
        if not staging_name:
            return None
        return self._scan([(self.folder / staging_name / "rows").path]), Days.parse(
            days
        )

    def _replace(self, df: DataFrame, days: Days) -> None:
        partitions = [f"{self.table.day_column}={day}" for day in self.days() & days]
        files_before = self.folder.files_in(partitions)
        self._save(self._within(df, days))
        # File names are unique per write, so a partition that still has an old file received no rows.
        stale_files = files_before & self.folder.files_in(partitions)
        stale_partitions = {
            name.partition("/")[0] for name in stale_files if name.endswith(".parquet")
        }
        for batch in batched(stale_partitions, _MAX_CONCURRENT_DAY_DELETES):
            run_concurrently(
                self._spark,
                (partial(self._clear, self.folder / name) for name in batch),
            )

    def _clear(self, partition_dir: Location) -> None:
        empty_df = self.table.empty(self._spark).drop(self.table.day_column)
        partition_dir.writer(empty_df).mode("overwrite").parquet(partition_dir.path)

    def _within(self, df: DataFrame, days: Days) -> DataFrame:
        df = self.table.conform(df, ADDED_STRUCT_COLUMN)
        column = self.table.day_column
        range_error = raise_error(
            f"{self.table.name} got a row outside the days being replaced"
        )
        return df.withColumn(
            column, when(days.covers(column), col(column)).otherwise(range_error)
        )

    def _save(self, df: DataFrame) -> None:
        if (self.folder / _STREAM_LOG).exists():
            raise RuntimeError(
                f"{self.folder.path} belongs to a stream, which is its only writer"
            )
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        rebalanced_df = self._as_stored(df).hint("rebalance", self.table.day_column)
        if self._order:
            rebalanced_df = rebalanced_df.sortWithinPartitions(
                self.table.day_column, *self._order
            )
        writer = self.folder.writer(rebalanced_df).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer = writer.mode("overwrite").partitionBy(self.table.day_column)
        # Per-file overhead dominates for small partitions, so avoid coalescing many into one task.
        with default_setting(self._spark, _MIN_PARTITION_SIZE_KEY, "1k"):
            writer.parquet(self.folder.path, compression=CODEC)

    def _day_folder(self, day: date) -> Location:
        return self.folder / f"{self.table.day_column}={day}"


class BlueGreenTable:
    """A versioned table that is overwritten in full.

    Versions alternate between the `blue` and `green` directories. A version is committed by
    writing its number next to its data files, so a failed write leaves the previous version
    active, and a new version can be computed from the old one.

    Streaming updates change a few keys at a time. They are stored as deltas in the version's
    `_updates` directory and compacted into the next version once there are `MAX_UPDATES` of them.
    """

    _SLOTS = ("blue", "green")

    def __init__(self, folder: Location, table: Table):
        self.folder = folder
        self.table = table

    def exists(self) -> bool:
        """Return whether a version has been committed."""
        return self._version() > 0

    def read(self) -> DataFrame:
        """Read the current version with the declared schema, applying any deltas."""
        version = self._version()
        if not version:
            raise MissingTableError(
                f"There is no table {self.table.name} at {self.folder.path}"
            )
        spark = self.folder.spark
        columns = self.table.stored_columns
        keys = list(self.table.key)
        base_df = spark.read.schema(to_ddl(columns)).parquet(self._slot(version).path)
        if not (paths := [update.path for update in self._updates(version)]):
            return base_df
        schema = to_ddl(columns | {"update_number": "int", "present": "boolean"})
        updates_df = spark.read.schema(schema).parquet(*paths)
        upserts_df = latest(updates_df, keys, "update_number", "present").where(
            "present"
        )
        return union_all(
            [base_df.join(updates_df, keys, "left_anti"), upserts_df]
        ).select(*columns)

    def replace(self, df: DataFrame) -> None:
        """Write `df` as the next version."""
        version = self._version() + 1
        slot = self._slot(version)
        writer = slot.writer(self.table.conform(df))
        writer.mode("overwrite").parquet(slot.path, compression=CODEC)
        (slot / "_version").write_text(str(version))

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Write `merge_fn(existing_df, df)`, or just `df` if this is the first version."""
        self.replace(merge_fn(self.read(), df) if self.exists() else df)

    def update(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Write a delta that deletes the keys in `old_df` and upserts the rows in `new_df`."""
        version = self._version()
        update_number = len(self._updates(version))
        target = self._update_folder(version, update_number)
        tombstones_df = old_df.select(*self.table.key, lit(False).alias("present"))
        changes_df = union_all(
            [self.table.conform(new_df).withColumn("present", lit(True)), tombstones_df]
        )
        delta_df = changes_df.withColumn("update_number", lit(update_number)).hint(
            "rebalance"
        )
        target.writer(delta_df).mode("overwrite").parquet(
            target.path, compression=CODEC
        )
        (target / "_complete").write_text("")
        if update_number + 1 >= MAX_UPDATES:
            self.replace(
                self.read().hint("rebalance").sortWithinPartitions(*self.table.key)
            )

    def _updates(self, version: int) -> list[Location]:
        folders = (
            self._update_folder(version, update_number) for update_number in count()
        )
        return list(takewhile(lambda folder: (folder / "_complete").exists(), folders))

    def _update_folder(self, version: int, update_number: int) -> Location:
        return self._slot(version) / "_updates" / str(update_number)

    def _version(self) -> int:
        return max(
            int((self.folder / slot / "_version").read_text() or 0)
            for slot in self._SLOTS
        )

    def _slot(self, version: int) -> Location:
        return self.folder / self._SLOTS[(version - 1) % len(self._SLOTS)]


class Layer:
    """A directory of tables. `layout` maps a table definition to its schema in this layer."""

    def __init__(
        self, folder: Location, layout: Callable[[Table], Table] = lambda table: table
    ):
        self.spark = folder.spark
        self.folder = folder
        self._layout = layout

    def daily(self, table: Table) -> DayPartitionedTable:
        """Return the storage for a table that is partitioned by day."""
        return DayPartitionedTable(self.folder / table.name, self._layout(table))

    def whole(self, table: Table) -> BlueGreenTable:
        """Return the storage for a table that is overwritten in full."""
        return BlueGreenTable(self.folder / table.name, self._layout(table))

    def strict(self) -> Layer:
        """Return a view of this layer that raises on missing tables instead of returning no rows."""
        return _StrictLayer(self.folder, self._layout)

    def holds(self, table: Table) -> bool:
        """Return whether the table's directory exists in this layer."""
        return (self.folder / table.name).exists()

    def read(self, table: Table, days: Days = ALL_DAYS) -> DataFrame:
        """Read a table. Missing partitions are empty, but a missing unpartitioned table raises."""
        if table.day_column is None:
            return self.whole(table).read()
        if table.compact:
            return self.whole(table).read().where(days.covers(table.day_column))
        return self.daily(table).read(days)


class _StrictLayer(Layer):
    def read(self, table: Table, days: Days = ALL_DAYS) -> DataFrame:
        if not self.holds(table):
            raise MissingTableError(
                f"There is no table {table.name} in {self.folder.path}"
            )
        return super().read(table, days)


class Lake:
    """The data lake layers under a single root directory."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike[str]):
        self.spark = spark
        self.root = Location(spark, root)
        self.raw = Layer(self.root / "raw", lambda table: table.as_text().sequenced())
        self.trusted = Layer(self.root / "trusted", Table.sequenced)
        self.curated = Layer(self.root / "curated")
        self.quarantine = Layer(self.root / "quarantine")
