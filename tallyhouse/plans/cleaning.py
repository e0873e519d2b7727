"""Queries that clean the source tables and report rejected records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse import tables
from tallyhouse.analytics.audits import compare_row_counts
from tallyhouse.days import Days
from tallyhouse.functions.parsing import parse_timestamp
from tallyhouse.functions.times import format_time
from tallyhouse.jobs import clean
from tallyhouse.operators.frames import union_tables
from tallyhouse.plans.inputs import FIRST_DAY, LAST_DAY, as_report, create_scratch_lake
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.landing import read_lines, records, split_lines
from tallyhouse.views import read_tables


def clean_user_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the trusted roster of distinct, non-null, non-empty user IDs."""
    return _build_trusted_report(spark, source_dir, tables.ROSTER).drop("seq")


def clean_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return trusted events, keeping the latest record per ID and day if valid."""
    return _build_trusted_report(spark, source_dir, tables.EVENT).drop("seq")


def clean_deposits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return trusted deposits, keeping the latest record per ID and day if valid."""
    return _build_trusted_report(spark, source_dir, tables.DEPOSIT).drop("seq")


def clean_withdrawals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return trusted withdrawals, keeping the latest record per ID and day if valid."""
    return _build_trusted_report(spark, source_dir, tables.WITHDRAWAL).drop("seq")


def clean_user_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return trusted level records, retaining `seq` to break ties within a second."""
    return _build_trusted_report(spark, source_dir, tables.USER_LEVEL)


def clean_all_tables(
    spark: SparkSession, source_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Clean all five tables for a date range and count raw and trusted rows per table and day."""
    lake = create_scratch_lake(spark)
    raw = Extracts(spark, source_dir)
    days = Days.between(first, last)
    clean.clean_tables(lake, raw, days)
    return compare_row_counts(
        read_tables(raw, tables.SOURCE_TABLES, days),
        read_tables(lake.trusted, tables.SOURCE_TABLES, days),
    )


def parse_landing_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the parsed timestamp, date and normalized string for each dated export record."""
    lines = read_lines(spark, source_dir)
    records_by_table = {
        table: records(split_lines(lines, table)) for table in tables.DATED_SOURCES
    }
    parsed = col("parsed")
    return (
        union_tables(records_by_table)
        .select(
            "seq", "table_name", parse_timestamp(col("event_timestamp")).alias("parsed")
        )
        .withColumns(
            {"event_date": parsed.cast("date"), "normalized": format_time(parsed)}
        )
    )


def quarantine_landing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine rejected export lines and return them with their rejection reasons."""
    lake = create_scratch_lake(spark)
    clean.quarantine_lines(lake, read_lines(spark, source_dir))
    return lake.quarantine.read(tables.REJECTED_LINES)


def quarantine_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine rejected raw rows and return their identifiers and rejection reasons."""
    lake = create_scratch_lake(spark)
    clean.quarantine_rows(lake, Extracts(spark, source_dir))
    rejected = lake.quarantine.read(tables.REJECTED_ROWS)
    return rejected.select("table_name", "seq", "reason", "superseded_by")


def _build_trusted_report(
    spark: SparkSession, source_dir: str, table: tables.Table
) -> DataFrame:
    lake = create_scratch_lake(spark)
    clean.clean_table(lake, Extracts(spark, source_dir), table)
    return as_report(lake.trusted.read(table))
