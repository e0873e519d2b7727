"""Streaming file sources that read from an inbox directory."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, raise_error
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.operators.frames import union_tables
from tallyhouse.sources.added import pack_added_columns
from tallyhouse.sources.files import Location
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.landing import LINE_COLUMNS
from tallyhouse.tables import DATED_SOURCES, MissingColumnsError, Table, to_ddl

LINES_FOLDER = "landing_lines"
# Partition columns of a stream's arrival log.
LOG_PARTITION_COLUMNS = ("table_name", "month")


@dataclass(frozen=True)
class Feed:
    """An inbox with one directory of Parquet files per source table, such as `<inbox>/deposit/`.

    With a trigger `interval` such as "10 minutes", a stream keeps running. Without one it processes
    the available files and stops, resuming from its checkpoint on the next start. `files_per_batch`
    splits a backlog into multiple micro-batches.

    A stream tracks processed file names for `max_file_age`, and ignores any file that is that much
    older than the newest. The default skips no files. Reduce it, to "30d" for example, if old files
    are moved out of the inbox and none arrive with an older modification time.

    A stream's schema is fixed at startup, so list any undeclared columns to retain in
    `added_columns`, with their types in the source files. They are stored as strings, and are null
    for files that lack them. More can be added on restart, and apply to files read from then on.
    """

    spark: SparkSession
    inbox: str
    interval: str | None = None
    files_per_batch: int | None = None
    max_file_age: str = "36500d"
    added_columns: Mapping[str, str] = field(default_factory=dict, hash=False)

    def __post_init__(self) -> None:
        if reserved_names := [
            name for name in self.added_columns if name.lower() in LOG_PARTITION_COLUMNS
        ]:
            raise ValueError(f"A stream cannot keep a column named {reserved_names[0]}")

    def rows(self, tables: Iterable[Table]) -> DataFrame:
        """Read the given dated source tables as one stream, with `table_name` and `file` columns."""

        def read_table_stream(table: Table) -> DataFrame:
            declared_columns = table.sequenced().columns
            added_columns = {
                n: t
                for n, t in self.added_columns.items()
                if n.lower() not in declared_columns
            }
            packed_columns = pack_added_columns(
                table, ((name, col(f"`{name}`")) for name in added_columns)
            )
            file_path = col("_metadata.file_path").alias("file")
            df = self._read(table.name, {**declared_columns, **added_columns})
            return table.dated(df.select(*declared_columns, *packed_columns, file_path))

        return union_tables({table: read_table_stream(table) for table in tables})

    def lines(self) -> DataFrame:
        """Read CSV export lines as a stream. A missing column or null value fails the query."""
        required_columns = {
            name: coalesce(name, raise_error(f"An arriving line lacks {name}"))
            for name in LINE_COLUMNS
        }
        return self._read(LINES_FOLDER, LINE_COLUMNS).withColumns(required_columns)

    def writer(
        self, stream_df: DataFrame, lake: Lake, stream_name: str
    ) -> DataStreamWriter:
        """Return a stream writer with this feed's trigger and a checkpoint location in the lake."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = stream_folder(lake, stream_name) / "checkpoint"
        return stream_df.writeStream.trigger(**trigger).option(
            "checkpointLocation", checkpoint.path
        )

    def _read(self, folder: str, columns: Mapping[str, str]) -> DataFrame:
        reader = self.spark.readStream.schema(to_ddl(columns)).option(
            "maxFileAge", self.max_file_age
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(f"{self.inbox}/{folder}")


def require_declared_columns(batch: DataFrame) -> None:
    """Raise if any file in a micro-batch from `Feed.rows` is missing a declared column.

    A missing column reads as null, so each row would become an invalid latest version and delete
    its key. Only files with an all-null column are opened to check their schemas.
    """
    columns_by_table = {
        table.name: table.sequenced().columns for table in DATED_SOURCES
    }
    data_columns = [
        name for name in batch.columns if name not in ("table_name", "file")
    ]
    counts_df = batch.groupBy("table_name", "file").agg(
        *(count(name).alias(name) for name in data_columns)
    )
    for counts in counts_df.collect():
        if null_columns := {
            name for name in columns_by_table[counts["table_name"]] if not counts[name]
        }:
            file_columns = batch.sparkSession.read.parquet(
                unquote(counts["file"])
            ).columns
            if missing := null_columns - {name.lower() for name in file_columns}:
                raise MissingColumnsError(
                    f"{counts['file']} lacks {', '.join(sorted(missing))}"
                )


def stream_folder(lake: Lake, stream_name: str) -> Location:
    """Return the directory for a stream's checkpoint and state."""
    return lake.root / "streams" / stream_name


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
