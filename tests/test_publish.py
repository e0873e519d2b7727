"""Tests that published SQL views, CSV exports and sketches match the warehouse data."""

import csv
from decimal import Decimal

import pytest

from tallyhouse import Days, Extracts, tables
from tallyhouse.analytics.sketches import active_users_by_period
from tallyhouse.jobs import publish
from tallyhouse.jobs.load import import_star_schema
from tallyhouse.sources.csv_tables import CsvTables
from tallyhouse.views import CuratedView, TrustedView
from tests.support import (
    FakeRawSource,
    timestamp_on_day,
    collect_star_schema,
    day,
    values,
)


def test_star_schema_round_trips_through_csv(spark, lake, awkward_dir, tmp_path):
    curated = CuratedView(TrustedView(Extracts(spark, awkward_dir)))
    csv_tables = CsvTables(spark, str(tmp_path / "csv"))
    publish.export_csv(curated, csv_tables)
    import_star_schema(lake, csv_tables)
    assert collect_star_schema(lake.curated) == collect_star_schema(curated)


def test_export_writes_standard_csv_and_overwrites_previous_export(spark, tmp_path):
    status = ' said "no", \\ twice\r'
    latest_deposits = [
        {"amount": Decimal("1e-8"), "tx_status": status},
        {"amount": None, "currency": "\r"},
    ]
    for deposits in ([{"id": 99}], latest_deposits):
        deposits_df = FakeRawSource(spark, deposit=deposits).curated.read(
            tables.FACT_DEPOSIT
        )
        CsvTables(spark, str(tmp_path)).write(
            tables.FACT_DEPOSIT, deposits_df.coalesce(1)
        )
    (part_file,) = (tmp_path / "deposit.csv").glob("part-*")
    with part_file.open(newline="") as file:
        header, *records = csv.reader(file)
    assert header == list(tables.FACT_DEPOSIT.columns)
    assert sorted(records) == [
        ["1", "2023-01-01 12:00:00", "ann", "0.00000001", "EUR", status],
        ["2", "2023-01-01 12:00:00", "ann", "", "\r", "completed"],
    ]


@pytest.mark.parametrize(
    "name", ["deposit.csv", "deposit.csv/notes.txt", "deposit.csv/_notes"]
)
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("kept")
    with pytest.raises(FileExistsError):
        CsvTables(spark, str(tmp_path)).write(
            tables.FACT_DEPOSIT, tables.DEPOSIT.empty(spark)
        )
    assert (tmp_path / name).read_text() == "kept"


def test_single_external_csv_file_is_parsed_strictly(spark, tmp_path):
    table = tables.USER_DAILY_SNAPSHOT
    csv_tables = CsvTables(spark, str(tmp_path))
    path = tmp_path / f"{table.name}.csv"
    header = ",".join(reversed(table.columns))
    path.write_text(f"{header}\nTrue,3.0,0,1,2023-01-01,007\n")
    assert values(csv_tables.read(table)) == [("007", day(1), 1, 0, 3, True)]
    path.write_text(f"{header}\nTrue,3.5,0,1,2023-01-01,007\n")
    with pytest.raises(Exception, match="Cannot read qty_logins"):
        csv_tables.read(table).collect()


def test_register_views_exposes_tables_to_sql(spark):
    publish.register_views(
        spark, FakeRawSource(spark, deposit=[{}], user_level=[{}]).curated
    )
    view_names = [table.name for table in tables.STAR_SCHEMA] + ["user_daily_snapshots"]
    assert all(spark.catalog.tableExists(name) for name in view_names)
    inactive_users_sql = (
        "SELECT user_id FROM dim_user EXCEPT SELECT user_id FROM user_daily_snapshots"
    )
    assert values(spark.sql(inactive_users_sql)) == [("bob",)]


def test_views_support_comparing_dates_and_timestamps_to_strings(spark):
    deposits = [{"event_timestamp": timestamp_on_day(1, "00:00:00")}, {}]
    publish.register_views(
        spark, FakeRawSource(spark, deposit=deposits, user_level=[{}]).curated
    )
    timestamp_filter_sql = "SELECT id FROM deposit WHERE event_timestamp = '2023-01-01'"
    assert values(spark.sql(timestamp_filter_sql)) == [(1,)]
    date_filter_sql = (
        "SELECT total_deposit_amount FROM daily_stats WHERE date = '2023-01-01'"
    )
    assert values(spark.sql(date_filter_sql)) == [(20,)]


def test_daily_sketches_are_overwritten_and_rolled_up(spark, lake):
    initial_events = [{"event_timestamp": timestamp_on_day(n)} for n in (1, 2, 3)]
    publish.publish_active_user_sketches(
        lake, FakeRawSource(spark, event=initial_events).curated
    )
    updated_curated = FakeRawSource(
        spark, event=[{"user_id": "bob", "event_timestamp": timestamp_on_day(2)}]
    ).curated
    publish.publish_active_user_sketches(
        lake, updated_curated, Days.between(day(2), day(3))
    )
    estimates_df = active_users_by_period(
        lake.curated.read(tables.ACTIVE_USER_SKETCHES)
    )
    assert values(estimates_df.where("period <> 'week'")) == [
        ("day", day(1), 1),
        ("day", day(2), 1),
        ("month", day(1), 2),
    ]
