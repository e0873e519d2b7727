"""Tests that split, rerun and resumed loads of a date range produce the same warehouse state."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse import ALL_DAYS, Days, Extracts, tables
from tallyhouse.jobs import load, runs
from tallyhouse.jobs.restate import (
    RawBatch,
    affected_days,
    apply_batch,
    restate_daily_stats,
)
from tallyhouse.operators import joins
from tallyhouse.sources.extracts import EXTRACT_NAMES, extract_columns
from tallyhouse.sources.lake import MissingTableError
from tallyhouse.views import CuratedView, TrustedView
from tests.support import (
    FakeRawSource,
    assert_equal_except_later_logins,
    timestamp_on_day,
    fill_record_defaults,
    collect_star_schema,
    day,
    values,
    write_parquet,
)

FIRST, LAST = date(2022, 12, 31), day(2)


@pytest.fixture(scope="module")
def raw(spark, awkward_dir):
    return Extracts(spark, awkward_dir)


@pytest.fixture(scope="module")
def expected(raw):
    raw_in_range = raw.where(Days.between(FIRST, LAST).covers("event_date"))
    return collect_star_schema(CuratedView(TrustedView(raw_in_range)))


def test_split_backfill_and_rerun_match_full_load(lake, raw, expected):
    runs.backfill(lake, raw, FIRST, FIRST)
    runs.backfill(lake, raw, day(1), LAST)
    assert collect_star_schema(lake.curated) == expected
    runs.backfill(lake, raw, FIRST, LAST)
    assert collect_star_schema(lake.curated) == expected


def test_multi_day_loads_match_full_load(lake, raw, expected):
    assert runs.run_daily_loads(
        lake, raw, FIRST, LAST, days_per_load=2
    ) == runs.loaded_days(lake)
    assert collect_star_schema(lake.curated) == expected


def test_daily_loads_resume_after_backfill_and_are_idempotent(lake, raw, expected):
    runs.backfill(lake, raw, FIRST, day(1))
    assert runs.run_daily_loads(lake, raw, FIRST, LAST) == Days.on(LAST)
    assert not runs.run_daily_loads(lake, raw, FIRST, LAST)
    runs.load_day(lake, raw, LAST)
    assert collect_star_schema(lake.curated) == expected


@pytest.mark.parametrize(
    "step", ["load_daily_stats", "load_level_history", "_evict_moved_ids"]
)
def test_run_resumes_after_failed_step(lake, raw, expected, monkeypatch, step):
    runs.backfill(lake, raw, FIRST, day(1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(load, step, lambda *_: 1 / 0)
        runs.run_daily_loads(lake, raw, FIRST, LAST)
    assert LAST not in runs.loaded_days(lake)
    assert collect_star_schema(lake.curated) != expected
    runs.run_daily_loads(lake, raw, FIRST, LAST)
    assert collect_star_schema(lake.curated) == expected


def test_load_without_roster_writes_nothing(lake):
    with pytest.raises(MissingTableError):
        load.load_star_schema(lake, lake.trusted, Days.on(day(1)))
    assert not lake.curated.folder.exists()


def test_reload_moves_ids_and_rewrites_only_affected_partitions(spark, lake):
    initial_deposits = [
        {"id": n, "event_timestamp": timestamp_on_day(n)} for n in (1, 2, 3, 4)
    ]
    load.load_deposits(lake, FakeRawSource(spark, deposit=initial_deposits).trusted)
    fact_table = lake.curated.daily(tables.FACT_DEPOSIT)
    files_before = fact_table.read(Days.on(day(4))).inputFiles()
    reloaded_deposits = [
        {"id": n, "event_timestamp": timestamp_on_day(2)} for n in (1, 3)
    ]
    load.load_deposits(
        lake, FakeRawSource(spark, deposit=reloaded_deposits).trusted, Days.on(day(2))
    )
    assert values(fact_table.read(), "id", "event_date") == [
        (1, day(2)),
        (3, day(2)),
        (4, day(4)),
    ]
    assert fact_table.read(Days.on(day(4))).inputFiles() == files_before


def test_daily_load_does_not_read_earlier_level_history_partitions(spark, lake):
    levels = [
        {"level": 3},
        {"user_id": "bob", "level": 4, "event_timestamp": timestamp_on_day(2)},
    ]
    trusted = FakeRawSource(
        spark, user_level=levels, deposit=[{"event_timestamp": timestamp_on_day(2)}]
    ).trusted
    load.load_segments(lake, trusted, Days.on(day(1)))
    (first_day_file,) = Path(lake.curated.folder.path).glob("user_level/*/*.parquet")
    first_day_file.write_text("made unreadable for the test")
    load.load_segments(lake, trusted, Days.on(day(2)))
    assert values(lake.curated.read(tables.DIM_USER_JURISDICTION), "current_level") == [
        (3,),
        (4,),
    ]
    assert values(lake.curated.read(tables.DAILY_STATS), "date", "level") == [
        (day(2), 3)
    ]


def test_reload_that_removes_level_restores_previous_level(spark, lake):
    levels = [{"level": 3}, {"level": 4, "event_timestamp": timestamp_on_day(2)}]
    load.load_segments(lake, FakeRawSource(spark, user_level=levels).trusted, ALL_DAYS)
    load.load_segments(lake, FakeRawSource(spark).trusted, Days.on(day(2)))
    assert values(lake.curated.read(tables.DIM_USER_JURISDICTION), "current_level") == [
        (3,)
    ]


def test_current_levels_include_separately_loaded_history(spark, lake):
    trusted = FakeRawSource(
        spark, user_level=[{}, {"level": 4, "event_timestamp": timestamp_on_day(2)}]
    ).trusted
    load.load_segments(lake, trusted, Days.on(day(1)))
    load.load_level_history(lake, trusted, Days.on(day(2)))
    load.load_segments(lake, trusted, Days.on(day(3)))
    assert values(lake.curated.read(tables.DIM_USER_JURISDICTION), "current_level") == [
        (4,)
    ]


def test_restated_stats_match_full_rebuild(lake, raw):
    before, after = (
        CuratedView(TrustedView(raw.delivered(Days.through(day(n))))) for n in (1, 2)
    )
    load.load_daily_stats(lake, before.trusted, before)
    assert restate_daily_stats(lake, raw, day(2)).count() > 0
    assert values(lake.curated.read(tables.DAILY_STATS)) == values(
        after.read(tables.DAILY_STATS)
    )
    assert restate_daily_stats(lake, raw, day(2)).count() == 0


@pytest.mark.parametrize("limit", [0, joins.MAX_BROADCAST_BYTES])
def test_late_level_affects_only_its_user_from_effective_date(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    late_arrival = {"batch_date": day(9)}
    records_by_table = {
        tables.DEPOSIT: [{"event_timestamp": timestamp_on_day(n)} for n in (1, 3, 5)],
        tables.WITHDRAWAL: [
            {"user_id": "bob", "event_timestamp": timestamp_on_day(6)},
            {"user_id": "bob", "event_timestamp": timestamp_on_day(7), **late_arrival},
        ],
        tables.USER_LEVEL: [{"event_timestamp": timestamp_on_day(3), **late_arrival}],
    }
    for table, records in records_by_table.items():
        path = tmp_path / f"{EXTRACT_NAMES[table]}.parquet"
        write_parquet(path, extract_columns(table), fill_record_defaults(records))
    extracts = Extracts(spark, str(tmp_path))
    affected_dates = affected_days(
        extracts, RawBatch.of_batch(extracts, day(9), records_by_table)
    )
    assert list(affected_dates) == [day(3), day(5), day(7)]


def test_incremental_batches_match_full_load(lake, raw):
    recent_raw = raw.where(col("event_date") >= lit("2022-12-31").cast("date"))
    runs.load_days(lake, recent_raw.delivered(Days.through(day(1))), ALL_DAYS)
    for day_number in (2, 3, 3):
        apply_batch(lake, recent_raw, day(day_number))
    rebuilt = CuratedView(TrustedView(recent_raw.delivered(Days.through(day(3)))))
    assert_equal_except_later_logins(lake.curated, rebuilt)


@pytest.mark.parametrize("days_per_load", [1, 2])
def test_dim_user_includes_users_without_standard_login_for_any_load_size(
    spark, lake, days_per_load
):
    events = [
        {"event_name": "2falogin", "event_timestamp": timestamp_on_day(n)}
        for n in (1, 2)
    ]
    runs.run_daily_loads(
        lake, FakeRawSource(spark, event=events), day(1), day(2), days_per_load
    )
    assert values(lake.curated.read(tables.DIM_USER)) == [("ann", None), ("bob", None)]


def test_daily_loads_after_import_preserve_imported_days(spark, lake):
    load.import_star_schema(
        lake, FakeRawSource(spark, deposit=[{}], user_level=[{"level": 3}]).curated
    )
    next_day_source = FakeRawSource(
        spark, deposit=[{"id": 2, "event_timestamp": timestamp_on_day(2)}]
    )
    assert runs.run_daily_loads(lake, next_day_source, FIRST, day(2)) == Days.on(day(2))
    assert values(lake.curated.read(tables.FACT_DEPOSIT), "id") == [(1,), (2,)]
    stats = values(lake.curated.read(tables.DAILY_STATS), "date", "level")
    assert stats == [(day(1), 3), (day(2), 3)]
