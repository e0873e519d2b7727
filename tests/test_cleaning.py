"""Tests for the precedence and scope of the cleaning rules."""

import pytest

from tallyhouse import Days, Extracts, Frames
from tallyhouse.jobs.clean import clean_table
from tallyhouse.operators.cleaning import clean
from tallyhouse.operators.rejects import find_rejected_rows
from tallyhouse.tables import DEPOSIT, EVENT, ROSTER, USER_LEVEL, MissingColumnsError
from tests.support import (
    FakeRawSource,
    timestamp_on_day,
    day,
    make_df,
    values,
    write_parquet,
)


def test_deduplication_keeps_highest_seq_per_day_regardless_of_timestamp(spark):
    duplicates = [
        {"id": 1, "event_timestamp": timestamp_on_day(1, "18:00:00")},
        {"id": 1, "event_timestamp": timestamp_on_day(1, "06:00:00.999")},
        {"id": 1, "event_timestamp": timestamp_on_day(2)},
    ]
    trusted_df = FakeRawSource(spark, event=duplicates).trusted.read(EVENT)
    assert values(trusted_df, "seq", "event_timestamp") == [
        (2, timestamp_on_day(1, "06:00:00")),
        (3, timestamp_on_day(2)),
    ]


def test_key_is_dropped_when_latest_duplicate_is_invalid(spark):
    source = FakeRawSource(
        spark, deposit=[{"id": 1}, {"id": 1, "currency": ""}, {"id": None}]
    )
    assert values(source.trusted.read(DEPOSIT)) == []
    rejected_df = find_rejected_rows(source.read(DEPOSIT), DEPOSIT)
    assert values(rejected_df, "seq", "reason", "superseded_by", "currency") == [
        (1, "superseded", 2, "EUR"),
        (2, "missing_value", None, ""),
        (3, "empty_key", None, "EUR"),
    ]


def test_rows_with_empty_keys_are_not_treated_as_duplicates(spark):
    raw_df = FakeRawSource(
        spark, user_level=[{"user_id": "", "seq": 0}, {"user_id": ""}]
    ).read(USER_LEVEL)
    rejected_df = find_rejected_rows(raw_df, USER_LEVEL)
    assert values(rejected_df, "reason", "superseded_by") == [("empty_key", None)] * 2


def test_only_amount_is_nullable(spark):
    rows = [
        {"amount": None},
        {"user_id": " "},
        {"tx_status": None},
        {"event_timestamp": None},
    ]
    assert values(FakeRawSource(spark, deposit=rows).trusted.read(DEPOSIT), "id") == [
        (1,),
        (2,),
    ]


def test_level_records_are_deduplicated_by_exact_timestamp(spark):
    times = ["10:00:00.9", "10:00:00.1", "10:00:00.1"]
    source = FakeRawSource(
        spark,
        user_level=[{"event_timestamp": timestamp_on_day(1, time)} for time in times],
    )
    assert values(source.trusted.read(USER_LEVEL), "seq") == [(1,), (3,)]


def test_keys_are_compared_after_casting_and_only_unparseable_rows_are_rejected(spark):
    # The unparseable values are synthetic.
    rows = [
        (1, "7", "2023-01-01", "123", "1", "EUR", "ok", "first"),
        (2, "007", "01/01/2023 23:30:00-06:00", "123", "2", "EUR", "ok", "second"),
        (3, "8", "2023-01-01", "123", "oops", "EUR", "ok", "bad amount"),
        (4, "x", "2023-01-01", "123", "1", "EUR", "ok", "bad id"),
        (5, "9", "2023-01-01", "123", None, "EUR", "ok", "no amount"),
    ]
    raw_df = make_df(
        spark, {**DEPOSIT.as_text().sequenced().columns, "note": "string"}, rows
    )
    assert values(clean(raw_df, DEPOSIT), "id", "event_date", "amount", "note") == [
        (7, day(1), 2, "second"),
        (9, day(1), None, "no amount"),
    ]


def test_external_dataframes_are_cast_to_declared_schema(spark):
    external_df = spark.sql("""
        SELECT 1L seq, 7 id, TIMESTAMP'2023-01-01 23:30:00.5' event_timestamp, 42 user_id,
            1e7 amount, 'EUR' currency, 'completed' tx_status""")
    trusted_df = clean(
        Frames(spark, {DEPOSIT: external_df}).read(DEPOSIT, Days.on(day(1))), DEPOSIT
    )
    assert dict(trusted_df.dtypes) == DEPOSIT.sequenced().stored_columns
    assert values(trusted_df, "event_timestamp", "user_id", "amount") == [
        (timestamp_on_day(1, "23:30:00"), "42", 10_000_000)
    ]


def test_roster_is_deduplicated_by_exact_user_id(spark):
    ids_df = make_df(
        spark, ROSTER.columns, [("a",), ("a",), ("A",), (" ",), ("",), (None,)]
    )
    assert values(clean(ids_df, ROSTER), "user_id") == [(" ",), ("A",), ("a",)]


@pytest.mark.parametrize("column", ["currency", "seq"])
def test_missing_column_raises(spark, column):
    with pytest.raises(MissingColumnsError, match=column):
        clean(FakeRawSource(spark).read(DEPOSIT).drop(column), DEPOSIT)


def test_extract_missing_declared_column_raises(spark, tmp_path):
    write_parquet(
        tmp_path / "raw_events.parquet", {"seq": "bigint", "id": "bigint"}, []
    )
    with pytest.raises(MissingColumnsError, match="event_name"):
        Extracts(spark, str(tmp_path)).read(EVENT)


def test_cleaning_overwrites_only_partitions_with_input(spark, lake):
    clean_table(
        lake,
        FakeRawSource(
            spark,
            event=[{"event_timestamp": timestamp_on_day(n)} for n in (1, 2, 3, 4)],
        ),
        EVENT,
    )
    second_batch = [
        {"id": 11, "event_timestamp": timestamp_on_day(1)},
        {"id": 12, "event_timestamp": timestamp_on_day(2), "user_id": None},
        {"id": 14, "event_timestamp": timestamp_on_day(4)},
    ]
    clean_table(
        lake, FakeRawSource(spark, event=second_batch), EVENT, Days.through(day(3))
    )
    assert values(lake.trusted.read(EVENT), "id") == [(3,), (4,), (11,)]
