"""Audit queries for source data quality and reconciliation between layers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import tables
from tallyhouse.analytics import audits, drift, integrity
from tallyhouse.days import ALL_DAYS, Days
from tallyhouse.jobs.load import load_star_schema
from tallyhouse.plans.inputs import REPORT_DAY, create_scratch_lake, trusted_view
from tallyhouse.sources.extracts import Extracts
from tallyhouse.views import read_tables, source_transactions


def profile_raw_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile missing values, distinct values and lengths for every raw source column."""
    raw = read_tables(Extracts(spark, source_dir), tables.SOURCE_TABLES)
    return audits.profile_columns(raw)


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile arrival delays to help choose the lookback window for daily loads."""
    raw = read_tables(Extracts(spark, source_dir), tables.DATED_SOURCES)
    return audits.late_arrival_profile(raw)


def conflicting_level_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find conflicting level records for the same user, jurisdiction and timestamp."""
    return audits.conflicting_level_records(
        Extracts(spark, source_dir).read(tables.USER_LEVEL)
    )


def unusual_daily_volumes(
    spark: SparkSession,
    source_dir: str,
    first: date = date.min,
    last: date | None = None,
) -> DataFrame:
    """Find days on which a source's trusted row count is zero or unusually low or high."""
    trusted = read_tables(trusted_view(spark, source_dir), tables.DATED_SOURCES)
    return audits.detect_volume_anomalies(trusted, first, last)


def ids_on_several_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find ids that appear on more than one day after cleaning."""
    id_tables = (tables.EVENT, tables.DEPOSIT, tables.WITHDRAWAL)
    return audits.ids_on_multiple_days(
        read_tables(trusted_view(spark, source_dir), id_tables)
    )


def users_missing_from_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find users who have activity in the trusted layer but are missing from the roster."""
    trusted = read_tables(trusted_view(spark, source_dir), tables.SOURCE_TABLES)
    return audits.users_missing_from_roster(trusted.pop(tables.ROSTER), trusted)


def reconcile_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile daily transaction counts across the trusted layer, facts, snapshot and stats."""
    trusted = trusted_view(spark, source_dir)
    return audits.reconcile_layers(
        trusted.read(tables.ROSTER),
        source_transactions(trusted),
        trusted.read(tables.USER_LEVEL),
    )


def check_star_schema(
    spark: SparkSession, source_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Load the warehouse, reload a past day, and count rows that violate key or integrity rules.

    Reloads are the error-prone case: they move ids back from later days and recompute levels.
    """
    lake = create_scratch_lake(spark)
    trusted = trusted_view(spark, source_dir)
    for days in (ALL_DAYS, Days.on(day)):
        load_star_schema(lake, trusted, days)
    return integrity.check_star_schema(read_tables(lake.curated, tables.STAR_SCHEMA))


def late_row_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report, per table and day, the rows that would be wrong if late data were never applied."""
    return drift.late_row_drift(Extracts(spark, source_dir))
