"""Tests that applying a batch never loses existing warehouse rows."""

import pytest

from tallyhouse import Days, Extracts, tables
from tallyhouse.jobs.clean import clean_tables
from tallyhouse.jobs.load import import_star_schema
from tallyhouse.jobs.publish import publish_change_feed
from tallyhouse.jobs.restate import apply_batch, restate_daily_stats
from tallyhouse.jobs.runs import backfill
from tallyhouse.sources.extracts import EXTRACT_NAMES, extract_columns
from tallyhouse.views import Layers
from tests.support import (
    timestamp_on_day,
    fill_record_defaults,
    collect_star_schema,
    day,
    values,
    write_parquet,
)

RECORDS = {
    tables.ROSTER: [{}],
    tables.EVENT: [{}],
    tables.DEPOSIT: [
        {},
        {"id": 1, "amount": 5, "batch_date": day(2)},
        {"batch_date": day(2)},
    ],
    tables.WITHDRAWAL: [
        {},
        {"id": 1, "event_timestamp": timestamp_on_day(2), "batch_date": day(2)},
    ],
    tables.USER_LEVEL: [{}],
}


@pytest.fixture
def extracts(spark, tmp_path):
    for table, records in RECORDS.items():
        path = tmp_path / "extracts" / f"{EXTRACT_NAMES[table]}.parquet"
        write_parquet(path, extract_columns(table), fill_record_defaults(records))
    return Extracts(spark, str(tmp_path / "extracts"))


def test_older_batch_does_not_overwrite_newer_batch(lake, extracts):
    for day_number in (2, 1):
        apply_batch(lake, extracts, day(day_number))
    assert collect_star_schema(lake.curated) == collect_star_schema(
        Layers.computed_from(extracts).curated
    )
    assert values(restate_daily_stats(lake, extracts, day(1))) == []


def test_apply_batch_to_imported_warehouse_requires_trusted_partitions(lake, extracts):
    first_batch = extracts.delivered(Days.on(day(1)))
    import_star_schema(lake, Layers.computed_from(first_batch).curated)
    with pytest.raises(ValueError, match="Clean"):
        apply_batch(lake, extracts, day(2))
    assert not lake.trusted.folder.exists()
    clean_tables(lake, first_batch)
    apply_batch(lake, extracts, day(2))
    assert collect_star_schema(lake.curated) == collect_star_schema(
        Layers.computed_from(extracts).curated
    )


def test_older_batch_does_not_overwrite_backfill(lake, extracts):
    backfill(lake, extracts, day(1), day(2))
    backfilled_state = collect_star_schema(lake.curated)
    apply_batch(lake, extracts, day(1))
    assert values(lake.curated.read(tables.FACT_DEPOSIT), "id", "amount") == [
        (1, 5),
        (3, 10),
    ]
    assert collect_star_schema(lake.curated) == backfilled_state


def test_change_feed_tracks_id_across_batches(spark, lake, tmp_path):
    versions = [
        (1, {}),
        (2, {"event_timestamp": timestamp_on_day(1, "12:00:00.5")}),
        (3, {"event_timestamp": timestamp_on_day(2), "amount": None}),
        (4, {"event_timestamp": timestamp_on_day(2), "currency": ""}),
        (5, {"user_id": None}),
        (6, {"seq": 0}),
        (7, {"amount": 7}),
        (8, {"amount": 8}),
        (8, {"amount": 7}),
    ]
    deposits = fill_record_defaults(
        [{"id": 1, "batch_date": day(n), **overrides} for n, overrides in versions]
    )
    for table, records in {tables.DEPOSIT: deposits, tables.WITHDRAWAL: []}.items():
        write_parquet(
            tmp_path / f"{EXTRACT_NAMES[table]}.parquet",
            extract_columns(table),
            records,
        )
    for batch_dates in (Days.through(day(4)), Days.since(day(4))):
        publish_change_feed(lake, Extracts(spark, str(tmp_path)), batch_dates)
    change_feed = lake.curated.daily(tables.TRANSACTION_CHANGES)
    assert values(
        change_feed.read(), "batch_date", "change", "event_timestamp", "amount"
    ) == [
        (day(1), "insert", timestamp_on_day(1), 10),
        (day(3), "update", timestamp_on_day(2), None),
        (day(4), "update", timestamp_on_day(1), 10),
        (day(5), "delete", None, None),
        (day(7), "insert", timestamp_on_day(1), 7),
    ]
    assert len(change_feed.read(Days.on(day(5))).inputFiles()) == 1
