"""Tests that lake tables handle empty, out-of-range and failed writes without data loss."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import expr

from tallyhouse import Days
from tallyhouse.session import default_setting, run_concurrently
from tallyhouse.sources.files import Location
from tallyhouse.sources.lake import DayPartitionedTable, MissingTableError
from tallyhouse.sources.scratch import scratch_folder, temporary_tables
from tallyhouse.tables import Table
from tests.support import day, make_df, values

NOTES = Table("notes", {"n": "int", "date": "date"}, key=("n",), day_column="date")


def failing(rows):
    return rows.withColumn("n", expr("IF(n < 0, n, raise_error('made to fail'))"))


def make_notes_df(spark, *id_day_pairs):
    return make_df(
        spark, NOTES.columns, [(n, day(d)) for n, d in id_day_pairs]
    ).repartition(2)


@pytest.fixture
def stored(spark, lake):
    table = lake.curated.daily(NOTES)
    table.replace(make_notes_df(spark, (1, 1), (2, 2), (3, 3), (4, 3)))
    return table


def collect_note_ids(rows):
    return [n for (n,) in values(rows, "n")]


def test_missing_partition_or_table_reads_as_empty_with_schema(spark, lake):
    table = lake.curated.daily(NOTES)
    assert table.read().dtypes == list(NOTES.columns.items())
    table.replace(make_notes_df(spark, (1, 1)))
    assert table.read(Days.on(day(9))).collect() == []


def test_reading_one_day_prunes_other_partitions(stored):
    df = stored.read(Days.on(day(2)))
    assert collect_note_ids(df) == [2]
    assert {Path(path).parent.name for path in df.inputFiles()} == {"date=2023-01-02"}


def test_replace_clears_target_partitions_without_rows_and_preserves_others(
    spark, stored
):
    original_files = stored.read(Days.on(day(3))).inputFiles()
    stored.replace(make_notes_df(spark, (9, 1)), Days.through(day(2)))
    assert collect_note_ids(stored.read()) == [3, 4, 9]
    assert stored.read(Days.on(day(3))).inputFiles() == original_files


def test_replace_fails_on_row_outside_target_partitions(spark, stored):
    with pytest.raises(Exception, match="outside the days"):
        stored.replace(make_notes_df(spark, (8, 1), (9, 3)), Days.on(day(1)))
    assert collect_note_ids(stored.read()) == [1, 2, 3, 4]


def test_failed_write_preserves_all_partitions(spark, stored):
    with pytest.raises(Exception, match="made to fail"):
        stored.replace(failing(make_notes_df(spark, (9, 1))))
    with pytest.raises(Exception, match="made to fail"):
        stored.rewrite(Days.on(day(3)), failing)
    assert collect_note_ids(stored.read()) == [1, 2, 3, 4]


def test_rewrite_removes_staging_directory(stored):
    stored.rewrite(Days.between(day(2), day(3)), lambda rows: rows.where("n = 4"))
    assert collect_note_ids(stored.read()) == [1, 4]
    assert not [name for name in stored.folder.children() if "staging" in name]


def test_next_write_recovers_rewrite_interrupted_during_swap(
    spark, stored, monkeypatch
):
    def crash_between_delete_and_rename(*_):
        shutil.rmtree(Path(stored.folder.path) / "date=2023-01-03")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DayPartitionedTable, "_save", crash_between_delete_and_rename)
        stored.rewrite(Days.on(day(3)), lambda rows: rows.where("n <> 3"))
    assert collect_note_ids(stored.read()) == [1, 2, 4]
    assert collect_note_ids(stored.read(Days.on(day(2)))) == [2]
    stored.replace(make_notes_df(spark, (9, 1)), Days.on(day(1)))
    assert collect_note_ids(stored.read()) == [2, 4, 9]


def test_unpartitioned_table_changes_only_on_successful_write(spark, lake):
    table = lake.curated.whole(NOTES)
    with pytest.raises(MissingTableError):
        table.read()
    for n in (1, 2, 3):
        table.merge(
            make_notes_df(spark, (n, 1)),
            lambda existing_df, new_df: existing_df.union(new_df),
        )
    with pytest.raises(Exception, match="made to fail"):
        table.replace(failing(table.read()))
    assert collect_note_ids(table.read()) == [1, 2, 3]
    table.replace(NOTES.empty(spark))
    assert collect_note_ids(table.read()) == []


def test_directory_listing_preserves_special_characters(spark, tmp_path):
    names = ["a,b", "{c}", "d e", "é"]
    for name in names:
        (tmp_path / name).mkdir()
    assert sorted(Location(spark, tmp_path).children()) == sorted(names)


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with temporary_tables(spark) as materialize:
        df = materialize(make_notes_df(spark, (1, 1)), "notes")
        assert collect_note_ids(df) == [1]
    assert not any(Location(spark, path).exists() for path in df.inputFiles())


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "x")


def test_default_setting_is_unset_on_last_exit_and_respects_explicit_value(spark):
    session = spark.newSession()
    config_key = "spark.sql.files.minPartitionNum"
    with default_setting(session, config_key, "5"):
        with default_setting(session, config_key, "5"):
            pass
        assert session.conf.get(config_key) == "5"
    assert session.conf.get(config_key, None) is None
    session.conf.set(config_key, "7")
    with default_setting(session, config_key, "5"):
        assert session.conf.get(config_key) == "7"


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_updates_preserve_base_files_until_compaction(spark, lake, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.lake.MAX_UPDATES", 3)
    table = lake.curated.whole(NOTES)
    table.replace(make_notes_df(spark, (1, 1), (2, 1), (3, 1)))
    base_files = set(table.read().inputFiles())
    table.update(
        make_notes_df(spark, (1, 1), (2, 1)), make_notes_df(spark, (2, 2), (4, 2))
    )
    with pytest.raises(Exception, match="made to fail"):
        table.update(
            make_notes_df(spark, (3, 1)), failing(make_notes_df(spark, (3, 9)))
        )
    table.update(make_notes_df(spark, (4, 2)), make_notes_df(spark, (1, 3)))
    assert values(table.read()) == [(1, day(3)), (2, day(2)), (3, day(1))]
    assert base_files < set(table.read().inputFiles())
    table.update(make_notes_df(spark, (3, 1)), make_notes_df(spark))
    assert values(table.read()) == [(1, day(3)), (2, day(2))]
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {"green"}
