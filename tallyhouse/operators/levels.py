"""Account level history, validity intervals and point-in-time joins.

Levels have daily granularity: the last record of a day applies to that entire day and stays in
effect until a later day has a record. A user has one level in each of their jurisdictions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    equal_null,
    inline,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tallyhouse.days import Days
from tallyhouse.functions.times import day_literal, midnight
from tallyhouse.operators.frames import latest, union_all
from tallyhouse.operators.joins import fits_broadcast, group_for_join, salted_join
from tallyhouse.tables import FACT_USER_LEVEL

HOLDER = ("user_id", "jurisdiction")
ROWS_PER_BUNDLE = 1000


def build_level_history(levels: DataFrame) -> DataFrame:
    """Return the latest trusted record for each user, jurisdiction and day."""
    latest_per_day = latest(levels, FACT_USER_LEVEL.key, *_record_order(levels))
    return latest_per_day.select(*FACT_USER_LEVEL.stored_columns)


def get_current_levels(levels: DataFrame) -> DataFrame:
    """Return the latest level per user and jurisdiction from trusted records or level history."""
    latest_records = latest(levels, HOLDER, *_record_order(levels))
    return latest_records.select(*HOLDER, col("level").alias("current_level"))


def extend_level_history(
    current_levels: DataFrame, later_history: DataFrame
) -> DataFrame:
    """Build a compact level history from the output of `get_current_levels` and later records.

    From the first day of `later_history` on, its effective levels match those of the full history.
    """
    sentinel_cols = {
        "event_timestamp": midnight(date.min),
        "event_date": day_literal(date.min),
    }
    baseline = current_levels.withColumnRenamed("current_level", "level").withColumns(
        sentinel_cols
    )
    return baseline.unionByName(later_history)


def get_levels_as_of(levels: DataFrame, day: date) -> DataFrame:
    """Return the records in effect at the end of `day` from trusted records or level history."""
    records_to_date = levels.where(Days.through(day).covers("event_date"))
    return latest(records_to_date, HOLDER, *_record_order(levels)).select(
        *FACT_USER_LEVEL.columns
    )


def build_level_intervals(history: DataFrame) -> DataFrame:
    """Collapse consecutive records with the same level into validity intervals (SCD Type 2).

    `valid_from` is inclusive. `valid_to` is exclusive, and null for the current level.

    The history has at most one row per user, jurisdiction and day, which bounds skew. It is
    partitioned by user alone so that `with_levels` can reuse the partitioning.
    """
    history_window = Window.partitionBy(*HOLDER).orderBy("event_date")
    return (
        history.repartition("user_id")
        .withColumn("previous", lag("level").over(history_window))
        .where(~col("level").eqNullSafe(col("previous")))
        .select(
            *HOLDER,
            col("event_date").alias("valid_from"),
            lead("event_date").over(history_window).alias("valid_to"),
            "level",
        )
    )


def with_levels(
    user_days: DataFrame, intervals: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to its user's effective levels on its `date`, giving one row per jurisdiction.

    Each row is compared with all of its user's intervals, so aggregate by user and day first. The
    cost per user then scales with the number of days rather than with transaction volume.
    """
    user_intervals = intervals.withColumnRenamed("user_id", "_holder")
    join_condition = (
        (col("user_id") == col("_holder"))
        & (col("date") >= col("valid_from"))
        & (col("valid_to").isNull() | (col("date") < col("valid_to")))
    )
    return user_days.join(user_intervals, join_condition, how).drop(
        "_holder", "valid_from", "valid_to"
    )


def with_levels_by_day(
    rows: DataFrame, intervals: DataFrame, how: str = "inner"
) -> DataFrame:
    """Apply `with_levels` to data with multiple rows per user and day, such as one per currency.

    Each user's daily rows are collected into an array before the range join, so levels are looked
    up once per batch with no extra shuffle. Groups larger than `ROWS_PER_BUNDLE` are split into
    multiple batches. `place_in_day` is the 1-based row number within each user and day.
    """
    value_cols = [name for name in rows.columns if name not in ("user_id", "date")]
    user_day_window = Window.partitionBy("user_id", "date").orderBy(*value_cols)
    batches = (
        rows.repartition("user_id")
        .withColumn("place_in_day", row_number().over(user_day_window))
        .groupBy("user_id", "date", ceil(col("place_in_day") / ROWS_PER_BUNDLE))
        .agg(collect_list(struct("place_in_day", *value_cols)).alias("rows"))
    )
    joined = with_levels(batches.select("user_id", "date", "rows"), intervals, how)
    return joined.select("*", inline("rows")).drop("rows")


def transactions_with_levels(
    transactions: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Apply `with_levels` to individual transactions, looking up levels once per user and day."""
    user_days = group_for_join(transactions, ["user_id", "date"]).count()
    daily_levels = with_levels(user_days, intervals)
    return salted_join(
        transactions, daily_levels, ["user_id", "date"], "id", sizes=user_days
    )


def find_affected_spans(
    levels: DataFrame, incoming: DataFrame, before: DataFrame | None = None
) -> DataFrame:
    """Return each user's date ranges (`first` to `last`) where `incoming` may change their level.

    `levels` holds those users' trusted records after the incoming batch is applied, starting on or
    before the batch's first day. Each range ends the day before the next such record. If `before`
    provides the prior trusted records for the same days, ranges whose level is known to be
    unchanged are excluded.
    """
    key = FACT_USER_LEVEL.key
    versions = {"new": levels} if before is None else {"new": levels, "old": before}
    histories = [
        build_level_history(rows).withColumnRenamed("level", name)
        for name, rows in versions.items()
    ]
    timeline = (
        union_all([incoming.select(*key, lit(True).alias("delivered")), *histories])
        .groupBy(*key)
        .agg(*(F.max(name).alias(name) for name in ("delivered", *versions)))
    )
    window = Window.partitionBy(*HOLDER)
    effective_levels = [
        last(name, True).over(window.orderBy("event_date")) for name in versions
    ]
    later_days = window.orderBy(desc("event_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_record_date = F.min(when(col("new").isNotNull(), col("event_date"))).over(
        later_days
    )
    spans = timeline.select(
        "user_id",
        "delivered",
        col("event_date").alias("first"),
        coalesce(next_record_date - 1, day_literal(date.max)).alias("last"),
        (lit(False) if before is None else equal_null(*effective_levels)).alias(
            "unchanged"
        ),
    )
    return spans.where("delivered AND NOT unchanged").select("user_id", "first", "last")


def find_days_within_spans(transactions: DataFrame, spans: DataFrame) -> Days:
    """Return the dates of transactions that fall within one of their user's `spans`."""
    user_days = transactions.select("user_id", "date")
    if fits_broadcast(spans):
        user_days = user_days.join(
            broadcast(spans.select("user_id")), "user_id", "left_semi"
        )
    joined = user_days.distinct().join(spans, "user_id")
    return Days.found_in(joined.where("date BETWEEN first AND last"), "date")


def _record_order(levels: DataFrame) -> list[str]:
    """Return the ordering columns for level records.

    Trusted records can share a timestamp, so `seq` breaks ties in favor of the later arrival. The
    level history has no such ties.
    """
    return [name for name in ("event_timestamp", "seq") if name in levels.columns]
