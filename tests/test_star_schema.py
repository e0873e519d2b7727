"""Tests for the business rules of the dimensions, fact tables and standard analytics queries."""

from decimal import Decimal

from tallyhouse import tables
from tallyhouse.analytics import questions
from tallyhouse.operators.dimensions import build_user_dimension_increment
from tallyhouse.tables import DAILY_STATS, FACT_DEPOSIT, USER_DAILY_SNAPSHOT
from tests.support import FakeRawSource, timestamp_on_day, day, values


def test_all_login_types_are_counted_but_only_standard_login_sets_last_login(spark):
    event_names = ["login", "2falogin", "login_api", "Login", "logout"]
    events = [
        {"event_name": name, "event_timestamp": timestamp_on_day(1, f"0{hour}:00:00")}
        for hour, name in enumerate(event_names)
    ]
    curated = FakeRawSource(spark, event=events).curated
    assert values(curated.read(tables.DIM_USER)) == [
        ("ann", timestamp_on_day(1, "00:00:00")),
        ("bob", None),
    ]
    assert values(curated.read(USER_DAILY_SNAPSHOT)) == [
        ("ann", day(1), 0, 0, 3, False)
    ]
    last_login_df = questions.user_last_login(curated.read(tables.DIM_USER), "bob")
    assert values(last_login_df) == [("bob", None)]


def test_user_dimension_increment_omits_users_with_only_non_login_events(spark):
    trusted = FakeRawSource(
        spark, event=[{"event_name": "logout"}, {"user_id": "stranger"}]
    ).trusted
    increment_df = build_user_dimension_increment(
        trusted.read(tables.ROSTER), trusted.read(tables.EVENT)
    )
    assert values(increment_df) == [("bob", None)]


def test_id_on_two_days_is_deduplicated_in_fact_but_counted_in_both_snapshots(spark):
    curated = FakeRawSource(
        spark,
        deposit=[{"id": 1, "event_timestamp": timestamp_on_day(n)} for n in (2, 1)],
    ).curated
    assert values(curated.read(FACT_DEPOSIT), "id", "event_date") == [(1, day(2))]
    assert values(curated.read(USER_DAILY_SNAPSHOT), "date", "qty_deposits") == [
        (day(1), 1),
        (day(2), 1),
    ]


def test_level_changes_in_same_second_keep_latest_arrival(spark):
    records = [
        {"level": 3, "event_timestamp": timestamp_on_day(2, "10:00:00.9")},
        {"level": 2, "event_timestamp": timestamp_on_day(2, "10:00:00.1")},
        {"level": 5, "event_timestamp": timestamp_on_day(1)},
    ]
    curated = FakeRawSource(spark, user_level=records).curated
    assert values(curated.read(tables.FACT_USER_LEVEL), "level") == [(2,), (5,)]
    assert values(curated.read(tables.DIM_USER_JURISDICTION)) == [("ann", "north", 2)]


def test_level_is_effective_from_start_of_its_event_date(spark):
    levels = [
        {"event_timestamp": timestamp_on_day(2)},
        {"level": 2, "event_timestamp": timestamp_on_day(4, "23:00:00")},
    ]
    deposits = [{"event_timestamp": timestamp_on_day(n, "08:00:00")} for n in (1, 3, 4)]
    stats_df = FakeRawSource(spark, user_level=levels, deposit=deposits).curated.read(
        DAILY_STATS
    )
    assert values(stats_df, "date", "level") == [(day(3), 1), (day(4), 2)]


def test_transaction_counts_in_each_jurisdiction_even_if_user_not_in_roster(spark):
    levels = [
        {"user_id": "stranger", "jurisdiction": name} for name in ("north", "south")
    ]
    curated = FakeRawSource(
        spark, user_level=levels, deposit=[{"user_id": "stranger"}, {}]
    ).curated
    stats = values(curated.read(DAILY_STATS), "jurisdiction", "total_deposit_amount")
    assert stats == [("north", 10), ("south", 10)]
    assert values(curated.read(USER_DAILY_SNAPSHOT), "user_id") == [("ann",)]


def test_active_users_are_counted_across_currencies_and_amounts_are_exact(spark):
    source = FakeRawSource(
        spark,
        user_level=[{}, {"user_id": "bob"}],
        deposit=[
            {"amount": Decimal("0.1")},
            {"amount": Decimal("0.2"), "tx_status": "failed"},
        ],
        withdrawal=[
            {"user_id": user_id, "currency": "BTC", "amount": None}
            for user_id in ("ann", "bob")
        ],
    )
    assert values(source.curated.read(DAILY_STATS)) == [
        (day(1), "BTC", 1, "north", 2, 2, 0, 0, 0),
        (day(1), "EUR", 1, "north", 2, 0, 1, 0, Decimal("0.3")),
    ]


def test_negative_total_is_stored_but_excluded_from_currency_count(spark):
    stats_df = FakeRawSource(
        spark, user_level=[{}], deposit=[{"amount": -5}]
    ).curated.read(DAILY_STATS)
    assert values(stats_df, "total_deposit_amount") == [(-5,)]
    assert values(questions.currencies_from_stats(stats_df, "deposit", day(1))) == [
        (0,)
    ]


def test_date_queries_distinguish_midnight_from_whole_day(spark):
    curated = FakeRawSource(spark, deposit=[{}] * 6).curated
    deposits_df = curated.read(FACT_DEPOSIT)
    snapshot_df = curated.read(USER_DAILY_SNAPSHOT)
    assert values(questions.frequent_depositors_to_date(deposits_df, day(1))) == []
    whole_day_df = questions.frequent_depositors_to_date(
        deposits_df, day(1), whole_day=True
    )
    assert values(whole_day_df) == [("ann", 6)]
    assert values(questions.currencies_from_fact(deposits_df, day(1))) == [(0, 1)]
    assert values(questions.frequent_depositors_single_day(snapshot_df, 6)) == [
        ("ann", day(1))
    ]
    assert values(questions.frequent_depositors_single_day(snapshot_df, 7)) == []
    assert values(questions.active_users_on_day(snapshot_df, day(9))) == [(0, 0)]


def test_active_users_by_day_is_sorted_by_date(spark):
    source = FakeRawSource(
        spark, event=[{"event_timestamp": timestamp_on_day(n)} for n in (5, 1, 9, 3)]
    )
    result_df = questions.active_users_by_day(source.curated.read(USER_DAILY_SNAPSHOT))
    assert [row["date"].day for row in result_df.collect()] == [1, 3, 5, 9]
