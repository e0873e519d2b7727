"""Streaming output matches batch output regardless of arrival order, batching and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import ALL_DAYS, Days, Extracts, tables
from tallyhouse.jobs.runs import load_days
from tallyhouse.sources.extracts import extract_columns
from tallyhouse.sources.landing import (
    LINE_COLUMNS,
    dated_records,
    read_lines,
    split_lines,
)
from tallyhouse.streaming.alerts import read_deposit_alerts, stream_deposit_alerts
from tallyhouse.streaming.curated import stream_tables
from tallyhouse.streaming.feed import LINES_FOLDER, Feed, await_all
from tallyhouse.streaming.ingest import stream_ingest
from tallyhouse.tables import DATED_SOURCES, DEPOSIT, EVENT, USER_LEVEL
from tallyhouse.views import CuratedView, TrustedView
from tests.awkward import generate_edge_case_lines, generate_edge_case_records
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


@pytest.fixture
def feed(spark, tmp_path):
    for table in DATED_SOURCES:
        (tmp_path / "inbox" / table.name).mkdir(parents=True)
    return Feed(spark, str(tmp_path / "inbox"))


def write_feed_file(feed, table, records):
    table_dir = Path(feed.inbox) / table.name
    file_index = len(list(table_dir.iterdir()))
    write_parquet(table_dir / f"{file_index}.parquet", extract_columns(table), records)


def delete_last_commits(lake):
    """Delete each checkpoint's latest commit to simulate a crash between write and commit."""
    for commits_dir in Path(lake.root.path).glob("streams/*/checkpoint/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def make_stream_runner(target, lake, feed, users):
    if target == tables.DEPOSIT_ALERTS:
        return lambda: await_all([stream_deposit_alerts(lake, feed, users)])
    return lambda: await_all([stream_tables(lake, feed, [target], users)])


def replay_shuffled(lake, feed, targets, users):
    for batch_index in range(2):
        for table in DATED_SOURCES:
            write_feed_file(
                feed, table, generate_edge_case_records(table, 300)[batch_index::2]
            )
        await_all([stream_tables(lake, feed, targets, users)])
        delete_last_commits(lake)


@pytest.mark.parametrize(
    "target",
    [
        tables.DIM_USER_JURISDICTION,
        tables.FACT_WITHDRAWAL,
        tables.USER_DAILY_SNAPSHOT,
        tables.DAILY_STATS,
    ],
    ids=lambda table: table.name,
)
def test_out_of_order_and_replayed_micro_batches_match_batch_output(
    spark, lake, feed, awkward_dir, target
):
    trusted = TrustedView(Extracts(spark, awkward_dir))
    replay_shuffled(lake, feed, [target], trusted)
    expected = values(CuratedView(trusted).read(target), *target.columns)
    assert values(lake.curated.read(target), *target.columns) == expected


def test_single_stream_maintains_full_star_schema(spark, lake, feed, awkward_dir):
    trusted = TrustedView(Extracts(spark, awkward_dir))
    replay_shuffled(lake, feed, tables.STAR_SCHEMA, trusted)
    assert_equal_except_later_logins(lake.curated, CuratedView(trusted))


def test_stream_after_bulk_load_requires_previously_loaded_rows(spark, lake, feed):
    bulk_source = FakeRawSource(spark, user_level=[{}], deposit=[{}, {}])
    load_days(lake, bulk_source, ALL_DAYS)
    correction = {"seq": 3, "id": 2, "amount": 5}
    write_feed_file(feed, DEPOSIT, fill_record_defaults([correction]))
    await_all([stream_tables(lake, feed, earlier=bulk_source)])
    expected = FakeRawSource(spark, user_level=[{}], deposit=[{}, {}, correction])
    assert collect_star_schema(lake.curated) == collect_star_schema(expected.curated)
    with pytest.raises(ValueError, match="loaded earlier"):
        stream_tables(lake, feed)


def test_table_is_unchanged_by_batches_without_relevant_rows(spark, lake, feed):
    source = FakeRawSource(
        spark, user_level=[{}], deposit=[{}], event=[{"event_timestamp": None}]
    )
    for table in (DEPOSIT, USER_LEVEL, EVENT):
        write_feed_file(feed, table, fill_record_defaults(source.records[table.name]))
        await_all([stream_tables(lake, feed, users=source.trusted)])
    assert collect_star_schema(lake.curated) == collect_star_schema(source.curated)


@pytest.mark.parametrize(
    "target, source, records, column, after_each",
    [
        pytest.param(
            tables.FACT_DEPOSIT,
            DEPOSIT,
            [
                {"id": 1},
                {"id": 1, "event_timestamp": timestamp_on_day(2)},
                {"id": 1, "event_timestamp": timestamp_on_day(2), "currency": None},
            ],
            "event_date",
            [[day(2)], [day(1)]],
            id="an id falls back to an earlier day",
        ),
        pytest.param(
            tables.DIM_USER_JURISDICTION,
            USER_LEVEL,
            [
                {},
                {"level": 2, "event_timestamp": timestamp_on_day(2)},
                {"level": None, "event_timestamp": timestamp_on_day(2)},
            ],
            "current_level",
            [[2], [1]],
            id="the level before a withdrawn one applies again",
        ),
        pytest.param(
            tables.USER_DAILY_SNAPSHOT,
            EVENT,
            [{"id": 1}, {"id": 1, "event_name": "logout"}],
            "qty_logins",
            [[1], []],
            id="an emptied snapshot row disappears",
        ),
        pytest.param(
            tables.DIM_USER,
            EVENT,
            [
                {"id": 1, "event_timestamp": timestamp_on_day(1, "12:00:00.7")},
                {"id": 1, "event_name": "logout"},
            ],
            "last_login",
            [[timestamp_on_day(1), None], [timestamp_on_day(1), None]],
            id="a last login never moves back",
        ),
    ],
)
def test_handles_correction_in_later_batch(
    spark, lake, feed, target, source, records, column, after_each
):
    run_stream = make_stream_runner(target, lake, feed, FakeRawSource(spark).trusted)
    *initial_records, correction = fill_record_defaults(records)
    for batch, expected in zip([initial_records, [correction]], after_each):
        write_feed_file(feed, source, batch)
        run_stream()
        assert values(lake.curated.read(target), column) == [
            (value,) for value in expected
        ]


def test_late_arriving_level_restates_days_outside_its_batch(lake, feed):
    run_stream = make_stream_runner(tables.DAILY_STATS, lake, feed, None)
    write_feed_file(
        feed,
        DEPOSIT,
        fill_record_defaults(
            [{"event_timestamp": timestamp_on_day(n)} for n in (1, 5)]
        ),
    )
    run_stream()
    write_feed_file(
        feed,
        USER_LEVEL,
        fill_record_defaults([{"level": 4, "event_timestamp": timestamp_on_day(3)}]),
    )
    run_stream()
    assert values(lake.curated.read(tables.DAILY_STATS), "date", "level") == [
        (day(5), 4)
    ]


def test_alert_is_raised_once_on_fifth_distinct_deposit(spark, lake, feed):
    run_stream = make_stream_runner(
        tables.DEPOSIT_ALERTS, lake, feed, FakeRawSource(spark).trusted
    )
    below_threshold = [{"id": n} for n in (1, 2, 3, 4, 4)] + [{"id": 5, "currency": ""}]
    write_feed_file(
        feed,
        DEPOSIT,
        fill_record_defaults(below_threshold + [{"user_id": "stranger"}] * 5),
    )
    run_stream()
    assert values(read_deposit_alerts(lake)) == []
    for deposit_id in (5, 6):
        write_feed_file(feed, DEPOSIT, fill_record_defaults([{"id": deposit_id}]))
        run_stream()
        delete_last_commits(lake)
        assert values(read_deposit_alerts(lake)) == [("ann", day(1), 1)]


def test_each_line_is_ingested_exactly_once(spark, lake, feed, awkward_dir):
    for batch_index in range(2):
        path = Path(feed.inbox) / LINES_FOLDER / f"{batch_index}.parquet"
        write_parquet(path, LINE_COLUMNS, generate_edge_case_lines(300)[batch_index::2])
        await_all(stream_ingest(lake, feed))
        delete_last_commits(lake)
    for table in DATED_SOURCES:
        expected_df = dated_records(split_lines(read_lines(spark, awkward_dir), table))
        assert values(lake.raw.read(table)) == values(expected_df)
    one_day = Days.on(day(1))
    assert (
        lake.raw.read(table, one_day).count()
        == table.on_days(expected_df, one_day).count()
    )
    with pytest.raises(RuntimeError, match="belongs to a stream"):
        lake.raw.daily(table).write(expected_df)


@pytest.mark.parametrize("target", [tables.FACT_DEPOSIT, tables.DEPOSIT_ALERTS])
def test_missing_column_fails_stream_before_writing_data(spark, lake, feed, target):
    run_stream = make_stream_runner(target, lake, feed, FakeRawSource(spark).trusted)
    write_feed_file(feed, DEPOSIT, fill_record_defaults([{"amount": None}]))
    run_stream()
    files_before = set(Path(lake.root.path).rglob("*.parquet"))
    columns = {
        name: dtype
        for name, dtype in extract_columns(DEPOSIT).items()
        if name != "tx_status"
    }
    write_parquet(
        Path(feed.inbox, "deposit", "a cut.parquet"),
        columns,
        fill_record_defaults([{"seq": 2}]),
    )
    with pytest.raises(StreamingQueryException, match="lacks tx_status"):
        run_stream()
    assert set(Path(lake.root.path).rglob("*.parquet")) == files_before


def test_small_batch_skips_old_level_records_and_dimension_rewrites(spark, lake, feed):
    old_timestamp = {"event_timestamp": timestamp_on_day(1).replace(year=2020)}
    users = FakeRawSource(spark).trusted
    root = Path(lake.root.path)
    write_feed_file(
        feed,
        USER_LEVEL,
        fill_record_defaults(
            [{"level": 3, **old_timestamp}, {"user_id": "bob", **old_timestamp}]
        ),
    )
    await_all([stream_tables(lake, feed, users=users)])
    dimension_files = set(root.glob("curated/dim_*/*/*.parquet"))
    (old_log_file,) = root.glob("streams/*/arrivals/*/month=2020-01-01/*.parquet")
    old_log_file.write_text("made unreadable for the test")

    write_feed_file(feed, DEPOSIT, fill_record_defaults([{}]))
    write_feed_file(feed, EVENT, fill_record_defaults([{}]))
    write_feed_file(
        feed,
        USER_LEVEL,
        fill_record_defaults([{"seq": 3, "user_id": "bob", "level": 5}]),
    )
    await_all([stream_tables(lake, feed, users=users)])
    assert values(lake.curated.read(tables.DAILY_STATS), "level") == [(3,)]
    assert values(lake.curated.read(tables.DIM_USER)) == [
        ("ann", timestamp_on_day(1)),
        ("bob", None),
    ]
    assert values(lake.curated.read(tables.DIM_USER_JURISDICTION), "current_level") == [
        (3,),
        (5,),
    ]
    assert set(root.glob("curated/dim_*/*/*.parquet")) == dimension_files


def test_only_batches_that_advance_last_login_are_written(spark, lake, feed):
    events = [
        {},
        {"event_name": "logout"},
        {"user_id": "stranger"},
        {},
        {"user_id": "bob"},
    ]
    for record in fill_record_defaults(events):
        write_feed_file(feed, EVENT, [record])
    make_stream_runner(
        tables.DIM_USER,
        lake,
        Feed(spark, feed.inbox, None, 1),
        FakeRawSource(spark).trusted,
    )()
    assert values(lake.curated.read(tables.DIM_USER)) == [
        ("ann", timestamp_on_day(1)),
        ("bob", timestamp_on_day(1)),
    ]
    assert len(list(Path(lake.root.path).glob("curated/dim_user/*/_updates/*"))) <= 2


def test_duplicate_id_with_different_user_reassigns_only_that_deposit(
    spark, lake, feed
):
    users = FakeRawSource(
        spark, user_id=[{"user_id": name} for name in ("ann", "bob", "cy")]
    ).trusted
    run_stream = make_stream_runner(tables.USER_DAILY_SNAPSHOT, lake, feed, users)
    deposits = [
        {},
        {},
        {"id": 2, "user_id": "cy"},
        {"user_id": "cy"},
        {"id": 1, "user_id": "bob"},
    ]
    *initial_records, correction = fill_record_defaults(deposits)
    for batch in (initial_records, [correction]):
        write_feed_file(feed, DEPOSIT, batch)
        run_stream()
    snapshot_df = lake.curated.read(tables.USER_DAILY_SNAPSHOT)
    assert values(snapshot_df, "user_id", "qty_deposits") == [("bob", 1), ("cy", 2)]


def test_late_arriving_level_restates_only_affected_days(lake, feed):
    run_stream = make_stream_runner(tables.DAILY_STATS, lake, feed, None)
    stats = lake.curated.daily(tables.DAILY_STATS)
    level_changes = [(1, 1), (4, 2), (2, 5), (6, 2)]
    levels = fill_record_defaults(
        [
            {"event_timestamp": timestamp_on_day(n), "level": level}
            for n, level in level_changes
        ]
    )
    write_feed_file(
        feed,
        DEPOSIT,
        fill_record_defaults(
            [{"event_timestamp": timestamp_on_day(n)} for n in (1, 3, 5, 7)]
        ),
    )
    write_feed_file(feed, USER_LEVEL, levels[:2])
    run_stream()
    unaffected_files = set(stats.read(~Days.on(day(3))).inputFiles())
    write_feed_file(feed, USER_LEVEL, levels[2:])
    run_stream()
    assert [level for _, level in values(stats.read(), "date", "level")] == [1, 5, 2, 2]
    assert set(stats.read(~Days.on(day(3))).inputFiles()) == unaffected_files


def test_arrival_log_compaction_preserves_all_rows(spark, lake, feed, monkeypatch):
    monkeypatch.setattr("tallyhouse.streaming.arrivals.MAX_SMALL_FILES", 2)
    run_stream = make_stream_runner(tables.FACT_DEPOSIT, lake, feed, None)
    later_version = {"id": 1, "event_timestamp": timestamp_on_day(2)}
    for record in fill_record_defaults(
        [{}, {}, later_version, {**later_version, "currency": None}]
    ):
        write_feed_file(feed, DEPOSIT, [record])
        run_stream()
    assert len(list(Path(lake.root.path).glob("streams/*/arrivals/*/*/*.parquet"))) == 2
    fact_rows = values(lake.curated.read(tables.FACT_DEPOSIT), "id", "event_date")
    assert fact_rows == [(1, day(1)), (2, day(1))]
