"""Queries for the twelve standard questions. Each reads only the tables and dates it needs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import tables
from tallyhouse.analytics import questions
from tallyhouse.analytics.questions import FREQUENT_DEPOSITS
from tallyhouse.days import Days
from tallyhouse.jobs.load import load_star_schema
from tallyhouse.jobs.publish import register_views
from tallyhouse.operators.facts import build_activity, daily_stats, user_daily_snapshot
from tallyhouse.plans.inputs import (
    LOGIN_RANGE,
    REPORT_DAY,
    curated_view,
    is_lake,
    open_layers,
    create_scratch_lake,
    trusted_view,
)
from tallyhouse.views import intervals_for


def active_users_on_day(
    spark: SparkSession, source_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Count active and transacting users on `day`."""
    snapshot = curated_view(spark, source_dir).read(
        tables.USER_DAILY_SNAPSHOT, Days.on(day)
    )
    return questions.active_users_on_day(snapshot, day)


def active_users_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count active and transacting users per day."""
    snapshot = curated_view(spark, source_dir).read(tables.USER_DAILY_SNAPSHOT)
    return questions.active_users_by_day(snapshot)


def users_without_deposit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return roster users who have never made a deposit, with their last login."""
    curated = curated_view(spark, source_dir)
    users = curated.read(tables.DIM_USER)
    deposits = curated.read(tables.FACT_DEPOSIT)
    return questions.users_without_deposit(users, deposits)


def current_user_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest level per user and jurisdiction."""
    levels = curated_view(spark, source_dir).read(tables.DIM_USER_JURISDICTION)
    return questions.current_user_levels(levels)


def frequent_depositors_to_date(
    spark: SparkSession,
    source_dir: str,
    day: date = REPORT_DAY,
    more_than: int = FREQUENT_DEPOSITS,
) -> DataFrame:
    """Return users whose deposit count exceeds `more_than` as of the start of `day`."""
    deposits = curated_view(spark, source_dir).read(tables.FACT_DEPOSIT)
    return questions.frequent_depositors_to_date(deposits, day, more_than)


def frequent_depositors_single_day(
    spark: SparkSession, source_dir: str, at_least: int = FREQUENT_DEPOSITS
) -> DataFrame:
    """Return (user, date) pairs with `at_least` or more deposits on that date."""
    trusted, curated = open_layers(spark, source_dir)
    if is_lake(spark, source_dir):
        snapshot = curated.read(tables.USER_DAILY_SNAPSHOT)
    else:
        deposits = build_activity(deposits=trusted.read(tables.DEPOSIT))
        snapshot = user_daily_snapshot(trusted.read(tables.ROSTER), deposits)
    return questions.frequent_depositors_single_day(snapshot, at_least)


def user_last_login(
    spark: SparkSession, source_dir: str, user_id: str | None = None
) -> DataFrame:
    """Return the last login time for each roster user, or only for `user_id` if given."""
    return questions.user_last_login(
        curated_view(spark, source_dir).read(tables.DIM_USER), user_id
    )


def logins_between_dates(
    spark: SparkSession, source_dir: str, login_range: tuple[date, date] = LOGIN_RANGE
) -> DataFrame:
    """Count logins per active user over an inclusive date range."""
    days = Days.between(*login_range)
    snapshot = curated_view(spark, source_dir).read(tables.USER_DAILY_SNAPSHOT, days)
    return questions.logins_between_dates(snapshot, *login_range)


def deposit_currencies_from_stats(
    spark: SparkSession, source_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Count distinct currencies deposited on `day`, using the daily stats."""
    return _currencies_from_stats(spark, source_dir, tables.DEPOSIT, day)


def withdrawal_currencies_from_stats(
    spark: SparkSession, source_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Count distinct currencies withdrawn on `day`, using the daily stats."""
    return _currencies_from_stats(spark, source_dir, tables.WITHDRAWAL, day)


def _currencies_from_stats(
    spark: SparkSession, source_dir: str, kind: tables.Table, day: date
) -> DataFrame:
    """Count currencies from a lake's stored stats; for extracts, compute stats for `kind` only."""
    (trusted, curated), days = open_layers(spark, source_dir), Days.on(day)
    if is_lake(spark, source_dir):
        stats = curated.read(tables.DAILY_STATS, days)
    else:
        df = trusted.read(kind, days)
        activity = (
            build_activity(deposits=df)
            if kind == tables.DEPOSIT
            else build_activity(withdrawals=df)
        )
        stats = daily_stats(activity, intervals_for(curated, days))
    return questions.currencies_from_stats(stats, kind.name, day)


def deposit_currencies_from_fact(
    spark: SparkSession, source_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Count distinct currencies deposited on `day`, using the deposit fact table."""
    deposits = curated_view(spark, source_dir).read(tables.FACT_DEPOSIT, Days.on(day))
    return questions.currencies_from_fact(deposits, day)


def withdrawal_currencies_from_fact(
    spark: SparkSession, source_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Count distinct currencies withdrawn on `day`, using the withdrawal fact table."""
    withdrawals = curated_view(spark, source_dir).read(
        tables.FACT_WITHDRAWAL, Days.on(day)
    )
    return questions.currencies_from_fact(withdrawals, day)


def answer_questions_from_warehouse(
    spark: SparkSession,
    source_dir: str,
    day: date = REPORT_DAY,
    login_range: tuple[date, date] = LOGIN_RANGE,
    deposit_threshold: int = FREQUENT_DEPOSITS,
) -> DataFrame:
    """Load the warehouse, register its SQL views and summarize all twelve answers from them."""
    lake = create_scratch_lake(spark)
    load_star_schema(lake, trusted_view(spark, source_dir))
    register_views(spark, lake.curated)
    parameters = questions.Parameters(day, login_range, deposit_threshold)
    answers = {
        name: query(spark.table, parameters)
        for name, query in questions.QUESTIONS.items()
    }
    return questions.summarize_answers(answers)
