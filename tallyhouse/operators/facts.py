"""Build the star schema fact tables.

The date is a grouping key, so single-day and multi-day loads use the same logic.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lead,
    row_number,
    sequence,
    when,
)

from tallyhouse.days import Days
from tallyhouse.functions.measures import LOGIN_EVENTS, is_event, is_kind, total_of
from tallyhouse.functions.times import day_literal
from tallyhouse.operators.frames import DedupStrategy, latest, union_tagged
from tallyhouse.operators.levels import with_levels_by_day
from tallyhouse.tables import DAILY_STATS

SNAPSHOT_COUNTS = {
    "qty_deposits": "deposit",
    "qty_withdrawals": "withdrawal",
    "qty_logins": "login",
}


def build_transaction_fact(
    trusted: DataFrame, deduplicate: DedupStrategy = latest
) -> DataFrame:
    """Deduplicate by id, keeping the latest day's row as if days were loaded in ascending order."""
    return deduplicate(trusted, ["id"], "event_date").drop("seq")


def build_activity(
    deposits: DataFrame | None = None,
    withdrawals: DataFrame | None = None,
    events: DataFrame | None = None,
    login_events: Sequence[str] = LOGIN_EVENTS,
) -> DataFrame:
    """Union deposits, withdrawals and logins into one DataFrame with `kind` and `date` columns."""
    logins = None if events is None else events.where(is_event(login_events))
    inputs = {"deposit": deposits, "withdrawal": withdrawals, "login": logins}
    provided_inputs = {kind: rows for kind, rows in inputs.items() if rows is not None}
    return union_tagged("kind", provided_inputs).withColumnRenamed("event_date", "date")


def user_daily_snapshot(roster: DataFrame, activity: DataFrame) -> DataFrame:
    """Count the rows from `build_activity` by kind for each roster user and day.

    `is_active` is true only on days with a deposit or withdrawal.
    """
    counts = [
        count_if(is_kind(kind)).alias(name) for name, kind in SNAPSHOT_COUNTS.items()
    ]
    return (
        activity.groupBy("user_id", "date")
        .agg(*counts)
        .join(roster.select("user_id"), "user_id", "left_semi")
        .withColumn("is_active", greatest("qty_deposits", "qty_withdrawals") > 0)
    )


def densify_snapshot(
    roster: DataFrame, snapshot: DataFrame, first: date, last: date
) -> DataFrame:
    """Fill snapshot gaps so every roster user has a row for each day from `first` to `last`.

    Each sparse row is exploded to cover the missing days after it, so only sparse rows are joined.
    """
    sparse = snapshot.where(Days.between(first, last).covers("date"))
    user_window = Window.partitionBy("user_id").orderBy("date")
    is_first = row_number().over(user_window) == 1
    exploded = (
        roster.select("user_id")
        .join(sparse, "user_id", "left")
        .withColumn("start", when(is_first, day_literal(first)).otherwise(col("date")))
        .withColumn(
            "end", coalesce(lead("date").over(user_window) - 1, day_literal(last))
        )
        .withColumn("day", explode(sequence("start", "end")))
    )
    has_record = col("day").eqNullSafe(col("date"))
    return exploded.select(
        "user_id",
        col("day").alias("date"),
        *(
            when(has_record, col(name)).otherwise(0).alias(name)
            for name in SNAPSHOT_COUNTS
        ),
        (has_record & col("is_active")).alias("is_active"),
    )


def aggregate_user_day_totals(transactions: DataFrame) -> DataFrame:
    """Sum transactions per user, day and currency, which limits skew from high-volume users."""
    return transactions.groupBy("user_id", "date", "currency").agg(
        bool_or(is_kind("deposit")).alias("deposited"),
        bool_or(is_kind("withdrawal")).alias("withdrew"),
        total_of("deposit").alias("deposit_amount"),
        total_of("withdrawal").alias("withdrawal_amount"),
    )


def daily_stats(transactions: DataFrame, intervals: DataFrame) -> DataFrame:
    """Aggregate amounts and distinct user counts per day, currency, level and jurisdiction.

    Regardless of status, a transaction counts in full in every jurisdiction where its user has a
    level that day, and is excluded if there is none. `total_active_users` covers all currencies
    for the day, level and jurisdiction.

    Pre-aggregated rows are unique per user, day and currency, and one row per user and day is
    flagged. This turns all three distinct counts into plain counts, using one pass and one join.
    """
    segment_window = Window.partitionBy("date", "level", "jurisdiction")
    return (
        with_levels_by_day(aggregate_user_day_totals(transactions), intervals)
        .groupBy(*DAILY_STATS.key)
        .agg(
            count_if(col("place_in_day") == 1).alias("marked_users"),
            count_if("withdrew").alias("total_distinct_withdrawal_users"),
            count_if("deposited").alias("total_distinct_deposit_users"),
            F.sum("withdrawal_amount").alias("total_withdrawal_amount"),
            F.sum("deposit_amount").alias("total_deposit_amount"),
        )
        .withColumn("total_active_users", F.sum("marked_users").over(segment_window))
        .select(*DAILY_STATS.columns)
    )
