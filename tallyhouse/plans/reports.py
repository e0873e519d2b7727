"""Reports on levels, segments, transactions, and user engagement and retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import tables
from tallyhouse.analytics import engagement, money, segments
from tallyhouse.days import Days
from tallyhouse.operators import levels
from tallyhouse.operators.logins import with_last_login
from tallyhouse.plans.inputs import (
    FIRST_DAY,
    LAST_DAY,
    REPORT_DAY,
    as_report,
    curated_view,
    open_layers,
    trusted_view,
)
from tallyhouse.views import fact_transactions, intervals_for, segment_inputs


def level_as_of_day(
    spark: SparkSession, source_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the level per user and jurisdiction as of the end of `day`."""
    return levels.get_levels_as_of(
        trusted_view(spark, source_dir).read(tables.USER_LEVEL), day
    )


def level_validity_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the level history as validity intervals for point-in-time lookups."""
    return intervals_for(curated_view(spark, source_dir))


def level_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report upgrades and downgrades per jurisdiction and month, with time at the prior level."""
    return segments.level_transitions(intervals_for(curated_view(spark, source_dir)))


def transactions_with_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each trusted transaction once per jurisdiction where its user had a level that day."""
    transactions = levels.transactions_with_levels(*_segment_inputs(spark, source_dir))
    columns = (
        "kind",
        "id",
        "date",
        "jurisdiction",
        "level",
        "user_id",
        "currency",
        "amount",
    )
    return as_report(transactions.select(*columns))


def segment_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count distinct transacting users per day, level and jurisdiction, across currencies."""
    return segments.segment_active_users(*_segment_inputs(spark, source_dir))


def segment_population_by_day(
    spark: SparkSession, source_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Count users per level and jurisdiction for each day in a date range."""
    intervals = intervals_for(
        curated_view(spark, source_dir), Days.between(first, last)
    )
    return segments.segment_population_by_day(intervals, first, last)


def monthly_stats_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up monthly user counts and amounts at three grains without double counting."""
    return as_report(segments.monthly_stats_rollup(*_segment_inputs(spark, source_dir)))


def currency_totals_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum deposit and withdrawal amounts per currency and day."""
    transactions = fact_transactions(curated_view(spark, source_dir))
    return as_report(money.currency_totals_by_day(transactions))


def running_net_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the daily running total of deposits minus withdrawals per user and currency."""
    return as_report(
        money.running_net_flow(fact_transactions(curated_view(spark, source_dir)))
    )


def top_depositors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten depositors per month and currency."""
    deposits = curated_view(spark, source_dir).read(tables.FACT_DEPOSIT)
    return as_report(money.top_depositors(deposits))


def withdrawal_status_by_interface(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize withdrawals by month, interface and status to show where they fail or stall."""
    withdrawals = curated_view(spark, source_dir).read(tables.FACT_WITHDRAWAL)
    return money.withdrawal_status_by_interface(withdrawals)


def last_login_before_withdrawal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each withdrawal with the time and type of the user's most recent prior login."""
    trusted, curated = open_layers(spark, source_dir)
    enriched = with_last_login(
        curated.read(tables.FACT_WITHDRAWAL), trusted.read(tables.EVENT)
    )
    return enriched.select(
        "id",
        "user_id",
        "event_timestamp",
        "login_time",
        "login_name",
        "seconds_since_login",
    )


def frequent_depositor_since(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return when each user's deposit count first exceeded five."""
    deposits = curated_view(spark, source_dir).read(tables.FACT_DEPOSIT)
    return engagement.frequent_depositor_since(deposits)


def rolling_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts for each day."""
    snapshot = curated_view(spark, source_dir).read(tables.USER_DAILY_SNAPSHOT)
    return engagement.rolling_active_users(snapshot)


def deposit_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count users in each monthly first-deposit cohort who still transact in later months."""
    return engagement.deposit_cohort_retention(
        fact_transactions(curated_view(spark, source_dir))
    )


def login_to_deposit_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count users at each funnel stage: first login, then deposit, then withdrawal."""
    trusted, curated = open_layers(spark, source_dir)
    return engagement.login_to_deposit_funnel(
        trusted.read(tables.ROSTER),
        trusted.read(tables.EVENT),
        curated.read(tables.FACT_DEPOSIT),
        curated.read(tables.FACT_WITHDRAWAL),
    )


def _segment_inputs(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    return segment_inputs(*open_layers(spark, source_dir))
