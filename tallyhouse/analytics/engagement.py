"""User activity, conversion and retention metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    lead,
    least,
    lit,
    months_between,
    sequence,
    when,
)

from tallyhouse.analytics.questions import FREQUENT_DEPOSITS
from tallyhouse.functions.measures import LOGIN_EVENTS, is_event, is_kind
from tallyhouse.functions.times import midnight, month_start, seconds_between
from tallyhouse.operators.frames import top_rows, union_all


def rolling_active_users(
    snapshot: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count exact distinct users over the trailing `window_sizes` calendar days, per active day.

    Each user-day row is valid until that user's next active day, so a user is counted only once on
    any date. Rows are counted by validity duration, and only those counts are exploded over the
    following days, so user rows are never multiplied by the window size.
    """
    next_day = lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    valid_days = least(datediff(next_day, "date"), lit(max(window_sizes)))
    counts = (
        snapshot.select("date", valid_days.alias("days"))
        .groupBy("date", "days")
        .count()
    )
    age = col("age")
    return (
        counts.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("date", age).alias("date"))
        .agg(
            bool_or(age == 0).alias("has_activity"),
            *(
                F.sum(when(age < n, col("count"))).alias(f"users_{n}d")
                for n in window_sizes
            ),
        )
        .where("has_activity")
        .drop("has_activity")
    )


def deposit_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly retention of transacting users, with cohorts by month of first deposit."""
    user_months = transactions.groupBy(
        "user_id", month_start("date").alias("month")
    ).agg(bool_or(is_kind("deposit")).alias("deposited"))
    cohort = F.min(when(col("deposited"), col("month"))).over(
        Window.partitionBy("user_id")
    )
    months_since = F.round(months_between("month", "cohort_month")).cast("int")
    return (
        user_months.withColumn("cohort_month", cohort)
        .where(col("month") >= col("cohort_month"))
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_users"))
        # Every member is active in the cohort's first month, so the maximum is the cohort size.
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_month")),
        )
        .select(
            "cohort_month",
            months_since.alias("months_since"),
            "cohort_users",
            "active_users",
            (col("active_users") / col("cohort_users")).alias("retention"),
        )
    )


def login_to_deposit_funnel(
    roster: DataFrame,
    events: DataFrame,
    deposits: DataFrame,
    withdrawals: DataFrame,
    deposit_within: timedelta = timedelta(days=7),
    withdraw_within: timedelta = timedelta(days=30),
) -> DataFrame:
    """Count roster users who logged in, then deposited, then withdrew, by month of first login."""
    login_step = (
        events.where(is_event(LOGIN_EVENTS))
        .groupBy("user_id")
        .agg(F.min("event_timestamp").alias("login"))
        .join(roster.select("user_id"), "user_id")
    )
    deposit_step = _add_funnel_step(
        login_step, "login", deposits, "deposit", deposit_within
    )
    withdrawal_step = _add_funnel_step(
        deposit_step, "deposit", withdrawals, "withdrawal", withdraw_within
    )
    return withdrawal_step.groupBy(month_start("login").alias("month")).agg(
        *(
            count(step).alias(f"{step}_users")
            for step in ("login", "deposit", "withdrawal")
        )
    )


def _add_funnel_step(
    users: DataFrame, prev_step: str, fact: DataFrame, step: str, max_delay: timedelta
) -> DataFrame:
    """Add a `step` column: each user's first `fact` timestamp within `max_delay` after `prev_step`.

    This is a binned range join. Bins are `max_delay` wide, so a user's conversion window overlaps
    two of them. Distinct timestamps are joined on user and bin, which limits each join key to one
    row per second in the bin.
    """
    max_seconds = int(max_delay.total_seconds())

    def to_bin(time_col: str) -> Column:
        return floor(
            seconds_between(midnight(date.min), col(time_col)) / max(max_seconds, 1)
        )

    user_bins = users.withColumn(
        "period", explode(array(to_bin(prev_step), to_bin(prev_step) + 1))
    )
    step_times = fact.select("user_id", col("event_timestamp").alias(step)).distinct()
    candidates = (
        user_bins.join(
            step_times.withColumn("period", to_bin(step)), ["user_id", "period"]
        )
        .where(seconds_between(col(prev_step), col(step)).between(0, max_seconds))
        .drop("period")
    )
    return (
        union_all([users, candidates])
        .groupBy(*users.columns)
        .agg(F.min(step).alias(step))
    )


def frequent_depositor_since(deposits: DataFrame) -> DataFrame:
    """Return the first and sixth deposit timestamps for users with more than five deposits."""
    qualifying_rank = FREQUENT_DEPOSITS + 1
    totals = deposits.groupBy("user_id").agg(
        F.min("event_timestamp").alias("first_deposit"),
        count("*").alias("qty_deposits"),
    )
    qualifying_deposits = (
        top_rows(deposits, ["user_id"], "event_timestamp", qualifying_rank, "position")
        .where(col("position") == qualifying_rank)
        .select("user_id", col("event_timestamp").alias("sixth_deposit"))
    )
    return totals.join(qualifying_deposits, "user_id").select(
        "user_id", "first_deposit", "sixth_deposit", "qty_deposits"
    )
