"""Persistent state for streams that accept arbitrarily late data.

A correction may arrive for a row of any age, so no watermark could bound a state store. Instead, a
stream logs its rows in the lake and reads back only the days or keys affected by a micro-batch.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.days import ALL_DAYS, Days
from tallyhouse.functions.times import month_start
from tallyhouse.sources.added import (
    ADDED_STRUCT_COLUMN,
    get_added_column_names,
    flatten_added_columns,
)
from tallyhouse.sources.lake import CODEC, DayPartitionedTable, Lake
from tallyhouse.streaming.feed import LOG_PARTITION_COLUMNS, stream_folder
from tallyhouse.tables import Table, TableSource

MAX_SMALL_FILES = 32
# Recompact a month only once its file count grows by this factor, to limit write amplification.
_GROWTH_FACTOR = 4


class ArrivalLog:
    """A log of every dated row a stream has received, readable as raw rows by table and day.

    Late data spreads a batch across weeks, so daily partitions would accumulate small files. The
    log is partitioned by event month instead, with files sorted by day to enable data skipping.
    Months with many files are compacted and sorted by key, so key lookups also skip most data.

    A batch replayed after a failure is logged again. This is safe: the duplicates have the same
    `seq` and are removed during cleaning. `earlier` provides the typed raw rows loaded before the
    stream started, which are unioned with the log on read instead of being copied.
    """

    def __init__(
        self,
        lake: Lake,
        stream_name: str,
        tables: Collection[Table],
        earlier: TableSource | None = None,
    ):
        self.spark = lake.spark
        self._earlier = earlier
        self._folder = stream_folder(lake, stream_name) / "arrivals"
        self._months = {table: self._by_month(table) for table in tables}

    def append(self, df: DataFrame) -> None:
        """Append dated rows from any tables, identified by `table_name`, without a shuffle."""
        for log_table in self._months.values():
            log_table.settle()
            log_table.note_added(get_added_column_names(df))
        dated_df = df.where("event_date IS NOT NULL").withColumn(
            "month", month_start("event_date")
        )
        sorted_df = dated_df.sortWithinPartitions(*LOG_PARTITION_COLUMNS, "event_date")
        writer = flatten_added_columns(
            sorted_df.drop("event_date", "file")
        ).write.partitionBy(*LOG_PARTITION_COLUMNS)
        writer.parquet(self._folder.path, mode="append", compression=CODEC)

    def compact(self, table: Table, days: Days) -> None:
        """Compact the monthly partitions covering `days` that have too many files."""
        log_table = self._months[table]

        def count_files(month: date) -> int:
            file_names = (log_table.folder / f"month={month}").children()
            return sum(name.endswith(".parquet") for name in file_names)

        for month in log_table.days() & days.from_month_starts():
            count_marker = log_table.folder / f"month={month}" / "_compacted_files"
            if count_files(month) > max(
                MAX_SMALL_FILES, _GROWTH_FACTOR * int(count_marker.read_text() or 0)
            ):
                log_table.rewrite(Days.on(month), lambda df: df)
                count_marker.write_text(str(count_files(month)))

    def read(self, table: Table, days: Days = ALL_DAYS) -> DataFrame:
        """Read the rows received so far for `days`, without listing files in other months."""
        months_df = self._months[table].read(days.from_month_starts())
        logged_df = table.on_days(months_df.drop("month"), days)
        if self._earlier is None:
            return logged_df
        historical_df = table.sequenced().conform(
            self._earlier.read(table, days), ADDED_STRUCT_COLUMN
        )
        return logged_df.unionByName(historical_df, allowMissingColumns=True)

    def _by_month(self, table: Table) -> DayPartitionedTable:
        """Return the storage for a table's log, partitioned by the first day of each month."""
        layout = replace(table.sequenced(), day_column="month")
        return DayPartitionedTable(
            self._folder / f"table_name={table.name}", layout, table.key[:1]
        )
