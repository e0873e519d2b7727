"""Publish the warehouse as SQL views, CSV files, a change feed and reporting tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import tables
from tallyhouse.analytics import sketches
from tallyhouse.days import ALL_DAYS, Days
from tallyhouse.operators import dimensions
from tallyhouse.operators.changes import build_transaction_changes
from tallyhouse.operators.facts import densify_snapshot
from tallyhouse.operators.frames import union_tagged
from tallyhouse.operators.joins import IdLookup
from tallyhouse.operators.merges import merge_days
from tallyhouse.session import run_concurrently
from tallyhouse.sources.added import flatten_added_columns
from tallyhouse.sources.csv_tables import CsvTables
from tallyhouse.sources.extracts import Extracts, extract_columns
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.scratch import materialize
from tallyhouse.tables import STAR_SCHEMA, USER_DAILY_SNAPSHOT, Table, TableSource
from tallyhouse.views import (
    fact_transactions,
    read_tables,
    segment_inputs,
    with_shared_cleaning,
)

SNAPSHOT_ALIAS = "user_daily_snapshots"


def register_views(spark: SparkSession, curated: TableSource) -> None:
    """Register each star schema table as a temporary view of the same name.

    The snapshot is also registered as `SNAPSHOT_ALIAS`. A view only sees the files that existed
    when it was registered, so register the views again after a load.
    """
    for table, df in read_tables(curated, STAR_SCHEMA).items():
        flatten_added_columns(df).createOrReplaceTempView(table.name)
    spark.table(USER_DAILY_SNAPSHOT.name).createOrReplaceTempView(SNAPSHOT_ALIAS)


def export_csv(curated: TableSource, target: CsvTables) -> None:
    """Write the seven star schema tables as CSV, overwriting any previous export.

    All tables are opened first, so a missing dimension fails before any file is overwritten.
    """
    with with_shared_cleaning(curated) as source:
        table_dfs = read_tables(source, STAR_SCHEMA).items()
        run_concurrently(
            target.spark, (partial(target.write, table, df) for table, df in table_dfs)
        )


def publish_change_feed(
    lake: Lake, extracts: Extracts, batch_dates: Days = ALL_DAYS
) -> None:
    """Overwrite the change feed of both transaction fact tables for `batch_dates`.

    Inserts, updates and deletes are partitioned by batch, so consumers read only new batches.
    When publishing a subset of batches, only the history of the ids in them is processed.
    """

    def build_changes(table: Table) -> DataFrame:
        raw_df = extracts.delivered(Days.through(batch_dates.last)).read(table)
        if batch_dates != ALL_DAYS:
            delivered_ids = (
                extracts.delivered(batch_dates).read(table).select("id").distinct()
            )
            raw_df = IdLookup(materialize(delivered_ids, "delivered-ids")).rows_in(
                raw_df
            )
        return build_transaction_changes(raw_df.select(*extract_columns(table)), table)

    changes_df = union_tagged(
        "kind", {table.name: build_changes(table) for table in tables.TRANSACTION_FACTS}
    )
    changes_table = lake.curated.daily(tables.TRANSACTION_CHANGES)
    changes_table.replace(
        changes_df.where(batch_dates.covers("batch_date")), batch_dates
    )


def publish_reporting_tables(lake: Lake, days: Days = ALL_DAYS) -> None:
    """Rebuild the reporting dimensions and user profile, and overwrite the sketches for `days`."""
    trusted, curated = lake.trusted, lake.curated
    tasks = [
        partial(publish_dim_currency, lake, curated),
        partial(publish_dim_jurisdiction, lake, trusted),
        partial(publish_dim_date, lake, curated),
        partial(publish_user_profile, lake, trusted, curated),
        partial(publish_active_user_sketches, lake, curated, days),
        partial(publish_segment_user_sketches, lake, trusted, curated, days),
    ]
    run_concurrently(lake.spark, tasks)


def publish_dense_snapshot(
    lake: Lake, trusted: TableSource, curated: TableSource, start: date, end: date
) -> None:
    """Overwrite a date range of the dense snapshot, which includes inactive users."""
    days = Days.between(start, end)
    sparse_df = curated.read(USER_DAILY_SNAPSHOT, days)
    dense_df = densify_snapshot(trusted.read(tables.ROSTER), sparse_df, start, end)
    lake.curated.daily(tables.DENSE_SNAPSHOT).replace(dense_df, days)


def publish_dim_currency(lake: Lake, curated: TableSource) -> None:
    """Rebuild the currency dimension from the transaction facts."""
    currency_df = dimensions.build_currency_dimension(fact_transactions(curated))
    lake.curated.whole(tables.DIM_CURRENCY).replace(currency_df)


def publish_dim_jurisdiction(lake: Lake, trusted: TableSource) -> None:
    """Rebuild the jurisdiction dimension from the trusted level records."""
    jurisdiction_df = dimensions.build_jurisdiction_dimension(
        trusted.read(tables.USER_LEVEL)
    )
    lake.curated.whole(tables.DIM_JURISDICTION).replace(jurisdiction_df)


def publish_dim_date(lake: Lake, curated: TableSource) -> None:
    """Rebuild the date dimension from the transaction facts."""
    lake.curated.whole(tables.DIM_DATE).replace(
        dimensions.build_date_dimension(fact_transactions(curated))
    )


def publish_user_profile(
    lake: Lake, trusted: TableSource, curated: TableSource
) -> None:
    """Rebuild the denormalized user profile table, with one row per user."""
    profile_df = dimensions.build_user_profile(
        *read_tables(trusted, (tables.ROSTER, tables.EVENT)).values(),
        fact_transactions(curated),
        curated.read(tables.DIM_USER_JURISDICTION),
    )
    lake.curated.whole(tables.USER_PROFILE).replace(profile_df)


def publish_active_user_sketches(
    lake: Lake, curated: TableSource, days: Days = ALL_DAYS
) -> None:
    """Overwrite the HyperLogLog sketches of active users for `days`."""
    sketches_df = sketches.active_user_sketches(curated.read(USER_DAILY_SNAPSHOT, days))
    _store_sketches(lake, tables.ACTIVE_USER_SKETCHES, sketches_df, days)


def publish_segment_user_sketches(
    lake: Lake, trusted: TableSource, curated: TableSource, days: Days = ALL_DAYS
) -> None:
    """Overwrite the HyperLogLog sketches of transacting users per segment for `days`."""
    sketches_df = sketches.segment_user_sketches(
        *segment_inputs(trusted, curated, days)
    )
    _store_sketches(lake, tables.SEGMENT_USER_SKETCHES, sketches_df, days)


def _store_sketches(
    lake: Lake, table: Table, sketches_df: DataFrame, days: Days
) -> None:
    lake.curated.whole(table).merge(
        sketches_df, partial(merge_days, table=table, days=days)
    )
