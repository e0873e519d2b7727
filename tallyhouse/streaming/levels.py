"""Streaming state of the latest user levels, so each batch avoids scanning all level records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.days import ALL_DAYS, Days
from tallyhouse.jobs.restate import RawBatch
from tallyhouse.operators.cleaning import clean
from tallyhouse.operators.frames import latest, union_all
from tallyhouse.operators.joins import UserLookup
from tallyhouse.operators.levels import HOLDER, build_level_history
from tallyhouse.sources.files import Location
from tallyhouse.sources.lake import BlueGreenTable
from tallyhouse.sources.scratch import Materializer
from tallyhouse.tables import USER_LEVEL, TableSource

_LATEST_RECORDS = replace(USER_LEVEL.sequenced(), name="latest_levels", key=HOLDER)


class LatestLevels:
    """Tracks the latest trusted level record per user and jurisdiction in a stream's log."""

    def __init__(self, stream_folder: Location, log: TableSource):
        self.table = BlueGreenTable(
            stream_folder / _LATEST_RECORDS.name, _LATEST_RECORDS
        )
        self._log = log

    def update(self, batch: RawBatch) -> None:
        """Idempotently merge an already logged batch into the state table.

        Only log records for the batch's users and dates are cleaned. A user's earlier records are
        read only if an invalid duplicate supersedes the last remaining record on their latest date.
        """
        if not self.table.exists():
            self.table.replace(
                _get_latest_records(clean(self._log.read(USER_LEVEL), USER_LEVEL))
            )
            return
        if not (days := batch.days(USER_LEVEL)):
            return
        users = batch.level_users
        state_df = users.rows_in(self.table.read())
        updates_df = self._records(users, days)
        is_restated = days.covers("event_date")
        retracted_df = state_df.where(is_restated).join(
            updates_df, [*HOLDER, "event_date"], "left_anti"
        )
        fallback_df = self._records(UserLookup(retracted_df), ALL_DAYS)
        self.table.update(
            state_df,
            _get_latest_records(
                union_all([state_df.where(~is_restated), updates_df, fallback_df])
            ),
        )

    def history_for(
        self, transactions_df: DataFrame, days: Days, store: Materializer
    ) -> DataFrame:
        """Return the level history needed for a point-in-time join with transactions in `days`.

        A latest record is effective from its event date onward, so the log is read only for users
        with a transaction that predates one of their latest records.
        """
        earliest_dates_df = transactions_df.groupBy("user_id").agg(
            F.min("date").alias("earliest")
        )
        state_df = store(
            self.table.read().join(earliest_dates_df, "user_id"), "held-levels"
        )
        users_needing_history = UserLookup(state_df.where("event_date > earliest"))
        return build_level_history(
            union_all(
                [
                    state_df,
                    self._records(users_needing_history, Days.through(days.last)),
                ]
            )
        )

    def _records(self, users: UserLookup, days: Days) -> DataFrame:
        if not users:
            return _LATEST_RECORDS.empty(self._log.spark)
        return clean(users.rows_in(self._log.read(USER_LEVEL, days)), USER_LEVEL)


def _get_latest_records(df: DataFrame) -> DataFrame:
    return latest(df, HOLDER, "event_timestamp", "seq")
