"""Streaming ingestion of export lines into the raw layer."""

from __future__ import annotations

from pyspark.sql.functions import shiftright
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.lake import Lake
from tallyhouse.sources.landing import dated_records, split_lines
from tallyhouse.streaming.feed import Feed
from tallyhouse.tables import DATED_SOURCES, Table

# Low bits of `seq` dropped to bucket consecutive lines for writing (up to 16 million per bucket).
_RUN_BITS = 24


def stream_ingest(lake: Lake, feed: Feed) -> list[StreamingQuery]:
    """Append incoming records with a valid timestamp to their raw table, partitioned by date.

    Starts one streaming query per dated table. Spark's file sink logs the files of each committed
    batch and readers see only those files, giving exactly-once semantics even after a failure.
    """
    return [_stream_table(lake, feed, table) for table in DATED_SOURCES]


def _stream_table(lake: Lake, feed: Feed, table: Table) -> StreamingQuery:
    records_df = dated_records(split_lines(feed.lines(), table))
    # Bucketing by `seq` range keeps small days in few files and spreads large days across tasks.
    num_partitions = lake.spark.sparkContext.defaultParallelism
    repartitioned_df = records_df.repartition(
        num_partitions, "event_date", shiftright("seq", _RUN_BITS)
    )
    writer = feed.writer(repartitioned_df, lake, f"ingest_{table.name}").partitionBy(
        "event_date"
    )
    return writer.format("parquet").start(lake.raw.daily(table).folder.path)
