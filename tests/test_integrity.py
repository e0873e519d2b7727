"""Tests for star schema integrity checks and audits, using synthetic violations."""

import pytest

from tallyhouse import tables
from tallyhouse.analytics.audits import diff_curated_tables, detect_volume_anomalies
from tallyhouse.analytics.integrity import check_star_schema
from tallyhouse.views import read_tables
from tests.support import FakeRawSource, timestamp_on_day, day, make_df, values


@pytest.fixture
def sound(spark):
    return read_tables(
        FakeRawSource(spark, deposit=[{}], user_level=[{}]).curated, tables.STAR_SCHEMA
    )


def test_violations_are_counted_per_rule(spark, sound):
    invalid_rows = {
        tables.FACT_DEPOSIT: [(1, timestamp_on_day(2), "ann", None, "", "completed")],
        tables.DIM_USER_JURISDICTION: [("bob", "north", 1)],
        tables.FACT_USER_LEVEL: [("ann", "north", 2, timestamp_on_day(2))],
        tables.USER_DAILY_SNAPSHOT: [("bob", day(1), 0, 0, 0, True)],
        tables.DAILY_STATS: [(day(2), "EUR", 1, "north", 1, 2, 0, 0, 0)],
    }
    invalid_tables = {
        table: sound[table].unionByName(
            table.dated(make_df(spark, table.columns, rows))
        )
        for table, rows in invalid_rows.items()
    }
    assert values(
        check_star_schema(sound | invalid_tables).where("violations > 0")
    ) == [
        ("daily_stats", "users_within_segment", 2, 1),
        ("deposit", "required_values", 2, 1),
        ("deposit", "unique_key", 2, 1),
        ("dim_user_jurisdiction", "matches_level_history", 2, 2),
        ("user_daily_snapshot", "active_means_transacted", 2, 1),
        ("user_daily_snapshot", "some_activity", 2, 1),
    ]


def test_differences_are_counted_per_day(spark):
    old_records = [{}, {}, {}, {"event_timestamp": timestamp_on_day(3)}]
    new_records = [
        {},
        {"amount": None},
        {"event_timestamp": timestamp_on_day(2)},
        {"event_timestamp": timestamp_on_day(3)},
    ]
    before, after = (
        read_tables(
            FakeRawSource(spark, deposit=records).curated,
            [tables.FACT_DEPOSIT, tables.DIM_USER],
        )
        for records in (old_records, new_records)
    )
    assert values(diff_curated_tables(before, after)) == [
        ("deposit", "2023-01-01", 0, 1, 1),
        ("deposit", "2023-01-02", 1, 0, 0),
    ]


def test_flags_missing_low_and_high_volume_days(spark):
    daily_counts = {1: 4, 2: 4, 3: 4, 4: 0, 5: 4, 6: 1, 7: 13, 8: 5}
    events = [
        {"event_timestamp": timestamp_on_day(n)}
        for n, count in daily_counts.items()
        for _ in range(count)
    ]
    source_dfs = read_tables(FakeRawSource(spark, event=events), [tables.EVENT])
    assert values(
        detect_volume_anomalies(source_dfs, day(1), day(9)), "event_date", "verdict"
    ) == [
        (day(4), "missing"),
        (day(6), "low"),
        (day(7), "high"),
        (day(9), "missing"),
    ]


def test_reports_every_outage_day_regardless_of_date_range(spark):
    events = [
        {"event_timestamp": timestamp_on_day(n)} for n in range(1, 15) for _ in range(2)
    ]
    source = FakeRawSource(
        spark, event=events, deposit=[{"event_timestamp": timestamp_on_day(31)}]
    )
    source_dfs = read_tables(source, [tables.EVENT, tables.DEPOSIT])
    outage = [("event", day(n), 0, 2.0, 14, "missing") for n in range(15, 32)]
    assert values(detect_volume_anomalies(source_dfs)) == outage
    assert values(detect_volume_anomalies(source_dfs, day(15), day(31))) == outage
    assert values(detect_volume_anomalies(source_dfs, day(31), day(31))) == outage[-1:]
