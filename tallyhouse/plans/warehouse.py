"""Queries that build and store the warehouse tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import tables
from tallyhouse.days import ALL_DAYS, Days
from tallyhouse.jobs import load, publish, runs
from tallyhouse.jobs.restate import apply_batch, restate_daily_stats
from tallyhouse.operators.dimensions import build_user_dimension_increment
from tallyhouse.plans.inputs import (
    FIRST_DAY,
    LAST_DAY,
    REPORT_DAY,
    as_report,
    build_control_report,
    curated_view,
    open_layers,
    create_scratch_lake,
    read_curated_report,
    trusted_view,
)
from tallyhouse.sources.csv_tables import CsvTables
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.views import Layers, TrustedView


def load_dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return the user dimension: every roster user with their last login."""
    lake = create_scratch_lake(spark)
    load.load_dim_user(lake, trusted_view(spark, source_dir))
    return read_curated_report(lake, tables.DIM_USER)


def load_dim_user_jurisdiction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return the dimension holding each user's current level per jurisdiction."""
    lake = create_scratch_lake(spark)
    load.load_current_levels(lake, curated_view(spark, source_dir))
    return read_curated_report(lake, tables.DIM_USER_JURISDICTION)


def load_fact_deposit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return the deposit fact table, keeping the latest trusted record per id."""
    lake = create_scratch_lake(spark)
    load.load_deposits(lake, trusted_view(spark, source_dir))
    return read_curated_report(lake, tables.FACT_DEPOSIT)


def load_fact_withdrawal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return the withdrawal fact table, keeping the latest trusted record per id."""
    lake = create_scratch_lake(spark)
    load.load_withdrawals(lake, trusted_view(spark, source_dir))
    return read_curated_report(lake, tables.FACT_WITHDRAWAL)


def load_fact_user_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return the level history: the latest record per user, jurisdiction and day."""
    lake = create_scratch_lake(spark)
    load.load_level_history(lake, trusted_view(spark, source_dir))
    return read_curated_report(lake, tables.FACT_USER_LEVEL)


def load_fact_user_daily_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return the daily snapshot of deposit, withdrawal and login counts per user."""
    lake = create_scratch_lake(spark)
    load.load_snapshot(lake, trusted_view(spark, source_dir))
    return read_curated_report(lake, tables.USER_DAILY_SNAPSHOT)


def load_fact_daily_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return daily amounts and user counts by currency, level and jurisdiction."""
    lake = create_scratch_lake(spark)
    load.load_daily_stats(lake, *open_layers(spark, source_dir))
    return read_curated_report(lake, tables.DAILY_STATS)


def daily_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily stats for all dates as one lazy plan over the extracts, without writing."""
    return as_report(curated_view(spark, source_dir).read(tables.DAILY_STATS))


def dim_user_day_increment(
    spark: SparkSession, source_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the incremental update to the user dimension for `day`."""
    trusted = trusted_view(spark, source_dir)
    return build_user_dimension_increment(
        trusted.read(tables.ROSTER), trusted.read(tables.EVENT, Days.on(day))
    )


def backfill_warehouse(
    spark: SparkSession, source_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Backfill a date range into an empty lake and return its control totals."""
    lake = create_scratch_lake(spark)
    runs.backfill(lake, Extracts(spark, source_dir), first, last)
    return build_control_report(lake)


def load_day(spark: SparkSession, source_dir: str, day: date = REPORT_DAY) -> DataFrame:
    """Bulk-load all earlier days, run the daily batch for `day`, and return the control totals."""
    lake = create_scratch_lake(spark)
    extracts = Extracts(spark, source_dir)
    load.load_star_schema(lake, TrustedView(extracts), Days.before(day))
    runs.load_day(lake, extracts, day)
    return build_control_report(lake)


def restate_late_batch(
    spark: SparkSession, source_dir: str, batch_date: date = date(2023, 1, 3)
) -> DataFrame:
    """Load daily stats from earlier batches, apply the late batch, and return the changed rows."""
    lake = create_scratch_lake(spark)
    extracts = Extracts(spark, source_dir)
    prior_extracts = extracts.delivered(Days.before(batch_date))
    load.load_daily_stats(lake, *Layers.computed_from(prior_extracts))
    return as_report(restate_daily_stats(lake, extracts, batch_date))


def apply_late_batch(
    spark: SparkSession, source_dir: str, batch_date: date = date(2023, 1, 3)
) -> DataFrame:
    """Bulk-load earlier batches, apply the late batch to every table, and return control totals."""
    lake = create_scratch_lake(spark)
    extracts = Extracts(spark, source_dir)
    runs.load_days(lake, extracts.delivered(Days.before(batch_date)), ALL_DAYS)
    apply_batch(lake, extracts, batch_date)
    return build_control_report(lake)


def transaction_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return each batch's inserts, updates and deletes of deposits and withdrawals."""
    lake = create_scratch_lake(spark)
    publish.publish_change_feed(lake, Extracts(spark, source_dir))
    return read_curated_report(lake, tables.TRANSACTION_CHANGES)


def export_curated_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the star schema as CSV and return the withdrawals read back from the export."""
    csv_tables = CsvTables(spark, scratch_folder(spark, "export"))
    publish.export_csv(curated_view(spark, source_dir), csv_tables)
    return as_report(csv_tables.read(tables.FACT_WITHDRAWAL).drop("event_date"))


def dense_user_daily_snapshot(
    spark: SparkSession,
    source_dir: str,
    first: date = REPORT_DAY,
    last: date = date(2023, 1, 31),
) -> DataFrame:
    """Publish and return a dense snapshot with one row per roster user and day in the range."""
    lake = create_scratch_lake(spark)
    publish.publish_dense_snapshot(lake, *open_layers(spark, source_dir), first, last)
    return read_curated_report(lake, tables.DENSE_SNAPSHOT)


def build_dim_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the currency dimension."""
    lake = create_scratch_lake(spark)
    publish.publish_dim_currency(lake, curated_view(spark, source_dir))
    return read_curated_report(lake, tables.DIM_CURRENCY)


def build_dim_jurisdiction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the jurisdiction dimension."""
    lake = create_scratch_lake(spark)
    publish.publish_dim_jurisdiction(lake, trusted_view(spark, source_dir))
    return read_curated_report(lake, tables.DIM_JURISDICTION)


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the date dimension."""
    lake = create_scratch_lake(spark)
    publish.publish_dim_date(lake, curated_view(spark, source_dir))
    return read_curated_report(lake, tables.DIM_DATE)


def user_profile_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return a wide table with one row per user, for self-service reporting."""
    lake = create_scratch_lake(spark)
    publish.publish_user_profile(lake, *open_layers(spark, source_dir))
    return read_curated_report(lake, tables.USER_PROFILE)
