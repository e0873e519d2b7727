"""Reports by segment, a (level, jurisdiction) pair. All are built on the level intervals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    lag,
    last_day,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.measures import is_kind, total
from tallyhouse.functions.times import day_literal, month_start
from tallyhouse.operators.facts import aggregate_user_day_totals
from tallyhouse.operators.levels import HOLDER, with_levels, with_levels_by_day


def segment_active_users(transactions: DataFrame, intervals: DataFrame) -> DataFrame:
    """Count distinct transacting, depositing and withdrawing users per day and segment."""
    user_days = transactions.groupBy("user_id", "date").agg(
        bool_or(is_kind("deposit")).alias("deposited"),
        bool_or(is_kind("withdrawal")).alias("withdrew"),
    )
    return (
        with_levels(user_days, intervals)
        .groupBy("date", "level", "jurisdiction")
        .agg(
            count("*").alias("total_active_users"),
            count_if("deposited").alias("deposit_users"),
            count_if("withdrew").alias("withdrawal_users"),
        )
    )


def segment_population_by_day(
    intervals: DataFrame, first: date, last: date
) -> DataFrame:
    """Count the users in each segment on every day of an inclusive date range.

    Entries and exits are summed per segment and day, and only the running totals are
    forward-filled, which avoids exploding to one row per user per day.
    """
    start, end = day_literal(first), day_literal(last)
    entry_delta = struct(col("valid_from").alias("day"), lit(1).alias("users"))
    exit_delta = struct(col("valid_to").alias("day"), lit(-1).alias("users"))
    day_window = Window.partitionBy("level", "jurisdiction").orderBy("day")
    return (
        intervals.select(
            "level", "jurisdiction", inline(array(entry_delta, exit_delta))
        )
        .where(col("day") <= end)
        .groupBy("level", "jurisdiction", greatest("day", start).alias("day"))
        .agg(F.sum("users").alias("users"))
        .withColumn("user_count", F.sum("users").over(day_window))
        .withColumn("until", coalesce(date_sub(lead("day").over(day_window), 1), end))
        .where(col("user_count") > 0)
        .withColumn("date", explode(sequence("day", "until")))
        .select("date", "level", "jurisdiction", "user_count")
    )


def level_transitions(intervals: DataFrame) -> DataFrame:
    """Count level transitions per month and jurisdiction, with mean days at the previous level."""
    next_level = lead("level").over(Window.partitionBy(*HOLDER).orderBy("valid_from"))
    return (
        intervals.withColumn("to_level", next_level)
        .where(col("to_level").isNotNull())
        .groupBy(
            month_start("valid_to").alias("month"),
            "jurisdiction",
            col("level").alias("from_level"),
            "to_level",
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("user_id").alias("user_count"),
            avg(datediff("valid_to", "valid_from")).alias("mean_days_held"),
        )
    )


def monthly_stats_rollup(transactions: DataFrame, intervals: DataFrame) -> DataFrame:
    """Roll up users and amounts per month and currency at level, jurisdiction and currency grain.

    A transaction is attributed to each of its user's jurisdictions, so daily stats are not
    additive. The currency grain counts it only in the user's oldest jurisdiction: levels never
    expire, so that jurisdiction is in effect whenever any other is.

    A user is counted on their first day in a group, detected from their previous transaction date
    for the same currency and month. Tasks therefore do not need to track distinct user ids, except
    for users who return to a level within a month.
    """
    user_window = Window.partitionBy("user_id").orderBy("valid_from", "jurisdiction")
    level_window = Window.partitionBy(*HOLDER, "level").orderBy("valid_from")
    enriched_intervals = (
        intervals.withColumn("level_since", col("valid_from"))
        .withColumn("last_left", lag("valid_to").over(level_window))
        .withColumn("next_return", lead("valid_from").over(level_window))
        .withColumn("held_since", F.min("valid_from").over(Window.partitionBy(*HOLDER)))
        .withColumn("oldest", F.first("jurisdiction").over(user_window))
    )
    month = month_start("date")
    month_window = Window.partitionBy("user_id", "currency", month).orderBy("date")
    totals = aggregate_user_day_totals(transactions).withColumn(
        "previous", lag("date").over(month_window)
    )
    is_returning = (col("last_left") > month) | (col("next_return") <= last_day("date"))
    amount_aggs = [
        total(name).alias(name) for name in ("deposit_amount", "withdrawal_amount")
    ]
    level_totals = (
        with_levels_by_day(totals, enriched_intervals)
        .groupBy(
            month.alias("month"),
            "currency",
            "jurisdiction",
            "level",
            expr("jurisdiction = oldest AS is_oldest"),
            when(is_returning, col("user_id")).alias("returning_user"),
        )
        .agg(
            expr("count_if(previous IS NULL OR previous < level_since) AS stays"),
            expr("count_if(previous IS NULL OR previous < held_since) AS holders"),
            *amount_aggs,
        )
    )
    grain = col("grain")
    grains = array(lit("level"), lit("jurisdiction"), lit("currency"))
    user_count = expr(
        "IF(grain = 'level', IF(returning_user IS NULL, stays, 1), holders)"
    )
    return (
        level_totals.withColumn("grain", explode(grains))
        .where((grain != "currency") | col("is_oldest"))
        .groupBy(
            "grain",
            "month",
            "currency",
            when(grain != "currency", col("jurisdiction")).alias("jurisdiction"),
            when(grain == "level", col("level")).alias("level"),
        )
        .agg(total(user_count).alias("user_count"), *amount_aggs)
    )
