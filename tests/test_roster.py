"""Tests that a roster update backfills history for late-arriving users."""

import pytest

from tallyhouse import ALL_DAYS, Days, tables
from tallyhouse.jobs import roster
from tallyhouse.jobs.runs import load_days
from tallyhouse.sources.lake import MissingTableError
from tests.support import FakeRawSource, timestamp_on_day, day, values


def test_update_roster_backfills_late_arriving_users_after_failure(
    spark, lake, monkeypatch
):
    late_user_record = {"user_id": "cy", "event_timestamp": timestamp_on_day(2)}
    source = FakeRawSource(
        spark,
        event=[{}, late_user_record],
        deposit=[late_user_record, {**late_user_record, "user_id": "bob"}],
    )
    load_days(lake, source, ALL_DAYS)
    snapshot_table = lake.curated.daily(tables.USER_DAILY_SNAPSHOT)
    files_before = snapshot_table.read(Days.on(day(1))).inputFiles()
    updated_source = FakeRawSource(
        spark, user_id=[{"user_id": name} for name in ("ann", "cy", "cy", "idle", None)]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(roster, "merge_last_logins", lambda *_: 1 / 0)
        roster.update_roster(lake, updated_source)

    for _ in range(2):
        roster.update_roster(lake, updated_source)
        users = values(lake.curated.read(tables.DIM_USER))
        assert users == [
            ("ann", timestamp_on_day(1)),
            ("bob", None),
            ("cy", timestamp_on_day(2)),
            ("idle", None),
        ]
        assert values(snapshot_table.read()) == [
            ("ann", day(1), 0, 0, 1, False),
            ("bob", day(2), 1, 0, 0, True),
            ("cy", day(2), 1, 0, 1, True),
        ]
    assert snapshot_table.read(Days.on(day(1))).inputFiles() == files_before


def test_update_roster_requires_trusted_history(spark, lake):
    with pytest.raises(MissingTableError):
        roster.update_roster(lake, FakeRawSource(spark))
    assert not lake.root.exists()
