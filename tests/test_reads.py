"""Tests that loads avoid redundant source scans."""

from pathlib import Path

import pytest

from tallyhouse import ALL_DAYS, Days, Extracts, Lake, tables
from tallyhouse.jobs import load, progress, runs
from tallyhouse.operators import sieve
from tallyhouse.sources.extracts import EXTRACT_NAMES, extract_columns
from tallyhouse.sources.files import Location
from tallyhouse.views import CuratedView, TrustedView
from tests.support import (
    timestamp_on_day,
    fill_record_defaults,
    collect_star_schema,
    day,
    make_df,
    get_executed_plan,
    values,
    write_parquet,
)

# Synthetic records: duplicates, IDs on multiple days, missing keys and values, and a late-arriving row.
EDGE_CASE_RECORDS = [
    {"id": 1},
    {"id": 1, "user_id": "bob"},
    {"id": 2, "seq": 3},
    {"id": 2, "seq": 3},
    {"id": 2, "event_timestamp": timestamp_on_day(2), "batch_date": day(2), "level": 2},
    {"id": 3, "amount": None},
    {
        "id": 3,
        "event_timestamp": timestamp_on_day(2),
        "batch_date": day(2),
        "jurisdiction": "south",
    },
    {
        "id": 3,
        "event_timestamp": timestamp_on_day(2),
        "batch_date": day(2),
        "user_id": "",
    },
    {"id": None, "event_timestamp": timestamp_on_day(3), "batch_date": day(9)},
    {"id": None, "user_id": None},
    {"id": 4, "event_timestamp": None},
    {"id": 4, "event_timestamp": timestamp_on_day(3), "batch_date": day(3)},
    {"id": 4, "event_timestamp": timestamp_on_day(7), "batch_date": day(7)},
    {
        "id": 5,
        "event_timestamp": timestamp_on_day(3),
        "batch_date": day(3),
        "user_id": "bob",
    },
]


@pytest.fixture
def raw(spark, tmp_path):
    for table, name in EXTRACT_NAMES.items():
        columns = extract_columns(table) | {"card fee": "int"}
        records = [
            {**record, "card fee": 2}
            for record in fill_record_defaults(EDGE_CASE_RECORDS)
        ]
        write_parquet(tmp_path / f"{name}.parquet", columns, records)
    return Extracts(spark, str(tmp_path))


@pytest.fixture
def scans(spark, monkeypatch):
    """Yield a function that counts scans of paths with a given suffix across all writes so far."""
    plans, original_writer = [], Location.writer

    def spy(location, df):
        plans.append(get_executed_plan(df))
        return original_writer(location, df)

    monkeypatch.setattr(Location, "writer", spy)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield lambda suffix: "".join(plans).count(f"{suffix}]")
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def collect_lake_state(lake):
    """Return the lake's trusted and curated rows, including added columns, and its load progress."""
    trusted_rows = [values(lake.trusted.read(table)) for table in tables.SOURCE_TABLES]
    curated_rows = [values(lake.curated.read(table)) for table in tables.STAR_SCHEMA]
    return (
        trusted_rows,
        curated_rows,
        progress.loaded_days(lake),
        progress.received_batches(lake),
    )


def test_daily_loads_scan_each_extract_once(lake, raw, scans):
    runs.run_daily_loads(lake, raw, day(1), day(2))
    assert [scans(f"{name}.parquet") for name in EXTRACT_NAMES.values()] == [1] * 5


def test_loads_from_staged_extracts_match_individual_loads(
    lake, raw, tmp_path, monkeypatch
):
    monkeypatch.setattr(runs, "MAX_DAYS_PER_COPY", 3)
    runs.run_daily_loads(lake, raw, day(1), day(4))
    reference_lake = Lake(lake.spark, tmp_path / "one-by-one")
    for day_number in (1, 2, 3, 4):
        runs.load_day(reference_lake, raw, day(day_number))
    assert collect_lake_state(lake) == collect_lake_state(reference_lake)


def test_failed_run_removes_staged_data_and_writes_no_later_days(
    lake, raw, monkeypatch
):
    checkpoint_dir = Path(lake.spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    monkeypatch.setattr(runs, "load_star_schema", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        runs.run_daily_loads(lake, raw, day(1), day(3))
    assert lake.trusted.daily(tables.DEPOSIT).days() == Days.on(day(1))
    assert progress.received_batches(lake).last == day(1)
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_load_detects_duplicate_ids_only_once(lake, raw, scans):
    load.load_star_schema(lake, TrustedView(raw))
    # Two scans find duplicate IDs. The fact table, snapshot and daily stats need one scan each.
    assert scans("raw_deposits.parquet") == scans("raw_withdrawals.parquet") == 5
    assert collect_star_schema(lake.curated) == collect_star_schema(
        CuratedView(TrustedView(raw))
    )


@pytest.mark.parametrize("words", [1, 1000])
def test_shared_deduplication_prefilter_is_correct_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    df = spark.range(500).selectExpr(
        "nullif(id % 400, 0) AS key", "id < 50 AS late", "id AS seq"
    )
    latest_per_day_df = sieve.sifted_latest(df, ["key", "late"], "seq", marking=True)
    latest_per_key_df = sieve.sifted_latest(
        latest_per_day_df.where("seq <> 7"), ["key"], "late"
    )
    assert latest_per_key_df.columns == df.columns
    assert values(latest_per_key_df, "seq") == [
        (n,)
        for n in (*range(7), *range(8, 50), *range(100, 400), 407, *range(450, 500))
    ]


def test_latest_batch_is_found_without_scanning_earlier_batches(spark, lake, tmp_path):
    extract_dir = tmp_path / "raw_deposits.parquet"
    for day_number in (1, 2):
        records = fill_record_defaults(
            [
                {
                    "event_timestamp": timestamp_on_day(day_number),
                    "batch_date": day(day_number),
                }
            ]
        )
        write_parquet(
            extract_dir / f"{day_number}.parquet",
            extract_columns(tables.DEPOSIT),
            records,
        )
    # Corrupt the first batch's data pages so that scanning them fails. Keep the Parquet footer readable.
    content = (extract_dir / "1.parquet").read_bytes()
    footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
    (extract_dir / "1.parquet").write_bytes(footer.rjust(len(content), b"\0"))
    days = Days.through(day(2))
    deposits_df = Extracts(spark, str(tmp_path)).read(tables.DEPOSIT, days)
    progress.note_deliveries(lake, [deposits_df], days)
    assert progress.received_batches(lake) == days


@pytest.mark.parametrize("days", [Days.on(day(3)), ALL_DAYS], ids=["day", "all"])
@pytest.mark.parametrize("numbers", [(), (1, 2), (2, 3), (1, 3, 9)], ids=str)
def test_latest_batch_is_recorded_regardless_of_load_range(spark, lake, days, numbers):
    batches_df = make_df(
        spark, {"batch_date": "date"}, [(None,), *((day(n),) for n in numbers)]
    )
    progress.note_deliveries(lake, [batches_df], days)
    expected = Days.through(day(max(numbers))) if numbers else Days()
    assert progress.received_batches(lake) == expected
