"""End-to-end CLI tests, from synthetic CSV exports to query results."""

import pytest

from tallyhouse import cli, tables
from tallyhouse.jobs.load import load_deposits
from tallyhouse.sources.csv_tables import CsvTables
from tallyhouse.sources.extracts import extract_columns
from tallyhouse.streaming.alerts import read_deposit_alerts
from tests.support import (
    FakeRawSource,
    fill_record_defaults,
    collect_star_schema,
    day,
    values,
    write_parquet,
)

EXPORTS = {
    "user_id": ["ann", "bob", "ann"],
    "event": ["1,2023-01-01 08:00:00.5+00,ann,login", "2,2023-01-03,bob,login"],
    "deposit": [
        "1,2023-01-01,ann,5,EUR,pending",
        "1,01/01/2023 09:00:00,ann,7.5,EUR,completed",
    ],
    "withdrawal": ['1,2023/01/02 09:00:00,ann,2,web,EUR,"failed, twice"'],
    "user_level": ["ann,south,9,2022-01-01", "ann,north,2,2023-01-01T23:00:00Z"],
}


@pytest.fixture
def run(spark, lake, monkeypatch, capsys):
    monkeypatch.setattr(cli, "create_session", lambda _cores: spark)

    def run_command(*arguments):
        cli.main(["--lake", lake.root.path, *map(str, arguments)])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def landing(tmp_path):
    for table in tables.SOURCE_TABLES:
        table_dir = tmp_path / "landing" / table.name
        table_dir.mkdir(parents=True)
        (table_dir / "all.csv").write_text(
            "\n".join([",".join(table.columns), *EXPORTS[table.name]])
        )
    return tmp_path / "landing"


def test_pipeline_end_to_end(run, lake, landing, tmp_path):
    etl_args = ("etl", landing, "--first", day(1), "--last", day(2))
    run(*etl_args)
    first_run = collect_star_schema(lake.curated)
    assert first_run["daily_stats"] == [
        (day(1), "EUR", 2, "north", 1, 0, 1, 0, 7.5),
        (day(2), "EUR", 2, "north", 1, 1, 0, 2, 0),
    ]
    run(*etl_args)
    assert collect_star_schema(lake.curated) == first_run

    run("catch-up", "--first", day(1), "--last", day(3))
    assert "2023-01-03 00:00:00" in run(
        "ask", "user_last_login", "--user", "bob", "--day", day(3)
    )
    assert "bob" in run("ask", "users_without_deposit")
    assert "failed, twice" in run("sql", "SELECT tx_status FROM withdrawal")
    assert "dim_user_jurisdiction" in run("totals")

    run("publish")
    profiles = values(
        lake.curated.read(tables.USER_PROFILE), "user_id", "main_currency"
    )
    assert profiles == [("ann", "EUR"), ("bob", None)]

    input_path = tmp_path / "inbox" / "deposit" / "new.parquet"
    write_parquet(
        input_path, extract_columns(tables.DEPOSIT), fill_record_defaults([{}] * 5)
    )
    run("stream-alerts", tmp_path / "inbox")
    assert values(read_deposit_alerts(lake), "user_id") == [("ann",)]


def test_report_check_and_compare_commands_on_loaded_lake(
    spark, run, lake, landing, tmp_path
):
    run("ingest", landing)
    run("backfill", "--first", day(1), "--last", day(2))
    assert "superseded" in run("quarantine-lines", landing)
    assert "north" in run("report", "level_as_of_day", day(2))
    run("report", "running_net_flow", "--output", tmp_path / "flow")
    assert values(spark.read.parquet(str(tmp_path / "flow")), "running_amount") == [
        (5.5,),
        (7.5,),
    ]
    run("publish-dense", "--first", day(1), "--last", day(2))
    assert lake.curated.read(tables.DENSE_SNAPSHOT).count() == 4

    run("check")
    run("export", tmp_path / "csv")
    lake.curated.daily(tables.FACT_USER_LEVEL).replace(
        tables.FACT_USER_LEVEL.empty(spark)
    )
    with pytest.raises(SystemExit, match="matches_level_history"):
        run("check")
    assert "user_level|2023-01-01" in run("compare", "--csv", tmp_path / "csv")
    run("import", tmp_path / "csv")
    assert "user_level" not in run("compare")


def test_stream_writes_only_selected_tables(run, lake, tmp_path):
    input_path = tmp_path / "inbox" / "deposit" / "new.parquet"
    write_parquet(
        input_path, extract_columns(tables.DEPOSIT), fill_record_defaults([{}])
    )
    run("stream-tables", tmp_path / "inbox", "--tables", "deposit")
    assert lake.curated.folder.children() == ["deposit"]


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["late_arrival_profile"], "needs --extracts"),
        (["top_depositors"], "Nothing has been loaded"),
        (
            ["segment_population_by_day", day(1), "--extracts", "somewhere"],
            "takes first and last",
        ),
    ],
)
def test_report_exits_with_message_on_missing_input(run, arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run("report", *arguments)


@pytest.mark.parametrize(
    "question, complaint",
    [
        ("active_users_on_day", "needs --day"),
        ("active_users_by_day", "Nothing has been loaded"),
    ],
)
def test_ask_exits_with_message_on_missing_input(run, question, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run("ask", question)


def test_same_day_deposits_are_counted_only_with_whole_day_flag(spark, run, lake):
    load_deposits(lake, FakeRawSource(spark, deposit=[{}] * 6).trusted)
    ask_args = ("ask", "frequent_depositors_to_date", "--day", day(1))
    assert "ann" not in run(*ask_args)
    assert "ann" in run(*ask_args, "--whole-day")


def test_backlog_is_processed_in_multiple_micro_batches(run, lake, tmp_path):
    for record in fill_record_defaults([{"id": 1}, {"id": 1, "amount": 5}]):
        input_path = tmp_path / "inbox" / "deposit" / f"{record['seq']}.parquet"
        write_parquet(input_path, extract_columns(tables.DEPOSIT), [record])
    run(
        "stream-tables",
        tmp_path / "inbox",
        "--tables",
        "deposit",
        "--files-per-batch",
        1,
    )
    assert {"0", "1"} <= set(
        (lake.root / "streams/deposit/checkpoint/commits").children()
    )
    assert values(lake.curated.read(tables.FACT_DEPOSIT), "id", "amount") == [(1, 5)]


def test_exporting_empty_lake_preserves_previous_export(spark, run, tmp_path):
    csv_tables = CsvTables(spark, str(tmp_path / "csv"))
    fact_table = tables.FACT_DEPOSIT
    csv_tables.write(
        fact_table, FakeRawSource(spark, deposit=[{}]).curated.read(fact_table)
    )
    with pytest.raises(FileNotFoundError, match="no table dim_user"):
        run("export", csv_tables.folder)
    assert values(csv_tables.read(fact_table), "id") == [(1,)]


def test_malformed_date_is_rejected_before_execution(run, lake):
    with pytest.raises(SystemExit):
        run("load-day", "--day", "yesterday")
    assert not lake.root.exists()
