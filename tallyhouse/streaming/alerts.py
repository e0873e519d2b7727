"""Exactly-once alerts for users who reach a daily deposit count threshold."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.analytics.questions import FREQUENT_DEPOSITS
from tallyhouse.days import Days
from tallyhouse.operators.cleaning import cast_and_validate
from tallyhouse.operators.joins import UserLookup
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Location
from tallyhouse.sources.lake import Lake
from tallyhouse.streaming.arrivals import ArrivalLog
from tallyhouse.streaming.feed import Feed, require_declared_columns
from tallyhouse.tables import (
    DEPOSIT,
    DEPOSIT_ALERTS,
    ROSTER,
    TEXT,
    TIME,
    Table,
    TableSource,
    to_ddl,
)

# The state stored for each deposit. Rows are logged with their micro-batch ID as `seq`.
_SEEN_DEPOSITS = Table(
    DEPOSIT.name,
    {"id": "bigint", "event_timestamp": TIME, "user_id": TEXT},
    key=("user_id", "event_date", "id"),
    day_column="event_date",
)


def stream_deposit_alerts(
    lake: Lake, feed: Feed, users: TableSource, min_deposits: int = FREQUENT_DEPOSITS
) -> StreamingQuery:
    """Start a stream that alerts when a roster user reaches `min_deposits` deposit IDs in a day.

    Alerts cannot be retracted, so a valid row counts even if a later version corrects it. Each
    alert is written to the partition of the micro-batch that reached the threshold, and a replay
    overwrites that partition with the same rows.
    """
    deposit_log = ArrivalLog(lake, DEPOSIT_ALERTS.name, [_SEEN_DEPOSITS])

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = cast_and_validate(batch_df, DEPOSIT).where("bad_field IS NULL")
        seq = lit(batch_id).cast("bigint").alias("seq")
        deposits_df = valid_df.select("table_name", *_SEEN_DEPOSITS.stored_columns, seq)
        tasks = [
            partial(Days.found_in, deposits_df, "event_date"),
            partial(UserLookup, deposits_df),
            partial(require_declared_columns, batch_df),
        ]
        days, depositors, _ = run_concurrently(lake.spark, tasks)
        deposit_log.append(deposits_df)
        crossings_df = _find_threshold_crossings(
            depositors.rows_in(deposit_log.read(_SEEN_DEPOSITS, days)),
            batch_id,
            min_deposits,
        )
        alerts_df = crossings_df.join(
            depositors.rows_in(users.read(ROSTER)), "user_id", "left_semi"
        )
        alerts_df.write.mode("overwrite").parquet(
            (_folder(lake) / f"batch_id={batch_id}").path
        )
        deposit_log.compact(_SEEN_DEPOSITS, days)

    writer = feed.writer(feed.rows([DEPOSIT]), lake, DEPOSIT_ALERTS.name)
    return writer.foreachBatch(write_alerts).start()


def read_deposit_alerts(lake: Lake) -> DataFrame:
    """Read all alerts, each with the `batch_id` that emitted it."""
    if not _folder(lake).exists():
        return DEPOSIT_ALERTS.empty(lake.spark)
    return lake.spark.read.schema(to_ddl(DEPOSIT_ALERTS.columns)).parquet(
        _folder(lake).path
    )


def _find_threshold_crossings(
    deposits_df: DataFrame, batch_id: int, min_deposits: int
) -> DataFrame:
    """Return the user-days whose distinct deposit count first reaches the threshold in this batch."""
    return (
        deposits_df.groupBy(*_SEEN_DEPOSITS.key)
        .agg(F.min("seq").alias("first_batch"))
        .groupBy("user_id", col("event_date").alias("date"))
        .agg(
            count_if(col("first_batch") < batch_id).alias("before"),
            count("*").alias("now"),
        )
        .where((col("before") < min_deposits) & (col("now") >= min_deposits))
        .select("user_id", "date")
    )


def _folder(lake: Lake) -> Location:
    return lake.curated.folder / DEPOSIT_ALERTS.name
