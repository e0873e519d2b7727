"""Keep curated tables up to date from a stream, regardless of row order or batch boundaries.

Each micro-batch is applied idempotently. Combined with the checkpoint, this means a restart
neither loses nor duplicates rows. A batch recomputes only the affected IDs, users and days, and
skips writes to unaffected tables.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from tallyhouse import tables
from tallyhouse.functions.measures import LAST_LOGIN_EVENTS, is_event
from tallyhouse.functions.times import truncate_to_seconds
from tallyhouse.jobs import load
from tallyhouse.jobs.restate import RawBatch, affected_days, refresh_transactions
from tallyhouse.operators import facts
from tallyhouse.operators.dimensions import dim_user
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import UserLookup, prepare_lookup_side, with_ids_of
from tallyhouse.operators.levels import get_current_levels, build_level_intervals
from tallyhouse.operators.merges import replace_rows_by_key
from tallyhouse.operators.sieve import sifted_latest
from tallyhouse.session import run_concurrently
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.scratch import temporary_tables
from tallyhouse.streaming.arrivals import ArrivalLog
from tallyhouse.streaming.feed import Feed, require_declared_columns, stream_folder
from tallyhouse.streaming.levels import LatestLevels
from tallyhouse.tables import (
    ROSTER,
    SOURCES_BY_TARGET,
    STAR_SCHEMA,
    USER_LEVEL,
    Table,
    TableSource,
)
from tallyhouse.views import Frames, TrustedView, read_tables, source_transactions


def stream_tables(
    lake: Lake,
    feed: Feed,
    targets: Collection[Table] = STAR_SCHEMA,
    users: TableSource | None = None,
    earlier: TableSource | None = None,
) -> StreamingQuery:
    """Start a streaming query that keeps some or all star schema tables up to date.

    The query reads only the sources its `targets` need, logs each row once across all targets, and
    must be their only writer. `users` provides the trusted roster and defaults to the lake.
    To continue from a bulk load, pass that load's typed raw rows as `earlier` on every start.
    """
    name = "-".join(sorted(target.name for target in targets))
    _check_log_covers_loaded_rows(lake, name, targets, takes_over=earlier is not None)
    required_sources = {
        source for target in targets for source in SOURCES_BY_TARGET[target]
    }
    sources = [source for source in tables.DATED_SOURCES if source in required_sources]
    log = ArrivalLog(lake, name, sources, earlier)
    levels = LatestLevels(stream_folder(lake, name), log)
    updater = _MicroBatchUpdater(lake, log, levels, targets, users or lake.trusted)
    return (
        feed.writer(feed.rows(sources), lake, name).foreachBatch(updater.apply).start()
    )


def _check_log_covers_loaded_rows(
    lake: Lake, name: str, targets: Collection[Table], takes_over: bool
) -> None:
    """Raise if existing tables would be recomputed from a log that lacks their source rows."""
    empty_start_marker = stream_folder(lake, name) / "_began_empty"
    if takes_over or empty_start_marker.exists():
        return
    # Last logins are only ever merged, so the user dimension cannot lose existing data.
    existing_tables = [
        t.name for t in targets if t != tables.DIM_USER and lake.curated.holds(t)
    ]
    if existing_tables:
        raise ValueError(
            f"To stream into {', '.join(existing_tables)}, give the raw rows loaded earlier"
        )
    empty_start_marker.write_text("")


class _MicroBatchUpdater:
    """Applies each micro-batch to the stream's target tables."""

    def __init__(
        self,
        lake: Lake,
        log: ArrivalLog,
        levels: LatestLevels,
        targets: Collection[Table],
        users: TableSource,
    ):
        self._lake = lake
        self._log = log
        self._levels = levels
        self._trusted = TrustedView(log, sifted_latest)
        self._users = users
        self._roster_is_in = False
        self._logged = {
            source
            for t in targets
            if t != tables.DIM_USER
            for source in SOURCES_BY_TARGET[t]
        }
        self._needs_levels = bool(
            {tables.DIM_USER_JURISDICTION, tables.DAILY_STATS} & {*targets}
        )
        handlers = {
            tables.DIM_USER: self._update_last_logins,
            tables.DIM_USER_JURISDICTION: self._update_current_levels,
            tables.FACT_DEPOSIT: partial(self._update_transactions, tables.DEPOSIT),
            tables.FACT_WITHDRAWAL: partial(
                self._update_transactions, tables.WITHDRAWAL
            ),
            tables.FACT_USER_LEVEL: self._update_level_history,
            tables.USER_DAILY_SNAPSHOT: self._update_snapshot,
            tables.DAILY_STATS: self._update_daily_stats,
        }
        self._updates = [handlers[target] for target in targets]

    def apply(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Validate and log a micro-batch, then update all target tables concurrently."""
        spark = self._lake.spark
        tasks = [
            partial(RawBatch, batch_df),
            partial(require_declared_columns, batch_df),
        ]
        batch, _ = run_concurrently(spark, tasks)
        if self._logged:
            self._log.append(batch_df)
        if self._needs_levels:
            self._levels.update(batch)
        run_concurrently(spark, (partial(handler, batch) for handler in self._updates))
        run_concurrently(
            spark, (partial(self._log.compact, t, batch.days(t)) for t in self._logged)
        )

    def _update_last_logins(self, batch: RawBatch) -> None:
        """A last login never moves back, so a login counts even if a later copy says otherwise.

        The first batch after a start goes through the whole roster, to add users listed since.
        """
        dimension = self._lake.curated.whole(tables.DIM_USER)
        roster_df = self._users.read(ROSTER)
        logins_df = batch.rows(tables.EVENT).where(is_event(LAST_LOGIN_EVENTS))
        logins_df = logins_df.withColumn(
            "event_timestamp", truncate_to_seconds(col("event_timestamp"))
        )
        scan_full_roster, self._roster_is_in = not self._roster_is_in, True
        if not dimension.exists():
            dimension.replace(dim_user(roster_df, logins_df))
            return
        existing_df = dimension.read().select(
            "user_id", struct("last_login").alias("stored")
        )
        if not scan_full_roster:
            if not (user_lookup := UserLookup(logins_df)):
                return
            roster_df = user_lookup.rows_in(roster_df)
            existing_df = user_lookup.rows_in(existing_df)
        needs_upsert = col("stored").isNull() | (struct("last_login") > col("stored"))
        upserts_df = (
            dim_user(roster_df, logins_df)
            .join(existing_df, "user_id", "left")
            .where(needs_upsert)
        )
        with temporary_tables(self._lake.spark) as materialize:
            upserts_df = materialize(upserts_df.drop("stored"), "last-logins")
            if not upserts_df.isEmpty():
                dimension.update(upserts_df, upserts_df)

    def _update_current_levels(self, batch: RawBatch) -> None:
        dimension = self._lake.curated.whole(tables.DIM_USER_JURISDICTION)
        if not dimension.exists():
            dimension.replace(get_current_levels(self._levels.table.read()))
        elif batch.days(USER_LEVEL):
            user_lookup = batch.level_users
            levels_df = get_current_levels(
                user_lookup.rows_in(self._levels.table.read())
            )
            dimension.update(user_lookup.rows_in(dimension.read()), levels_df)

    def _update_transactions(self, source: Table, batch: RawBatch) -> None:
        # The ID filter must be pushed down to the scan; `sifted_latest` would read every row's key.
        refresh_transactions(self._lake, TrustedView(self._log), batch, source)

    def _update_level_history(self, batch: RawBatch) -> None:
        load.load_level_history(self._lake, self._trusted, batch.days(USER_LEVEL))

    def _update_snapshot(self, batch: RawBatch) -> None:
        """Recompute the batch's days for every user referenced by any version of an incoming ID.

        This also removes rows left with no activity after corrections. New days are computed in full.
        """
        spark = self._lake.spark
        snapshot = self._lake.curated.daily(tables.USER_DAILY_SNAPSHOT)
        sources = (tables.DEPOSIT, tables.WITHDRAWAL, tables.EVENT)
        batch_days = batch.days(*sources)
        roster_df = self._users.read(ROSTER)
        days = snapshot.days() & batch_days
        if (new_days := batch_days - days) or not days:
            load.load_snapshot(
                self._lake, Frames(spark, {ROSTER: roster_df}, self._trusted), new_days
            )
        if not days:
            return
        late_dfs = {
            t: t.on_days(batch.rows(t), days) for t in sources if batch.days(t) & days
        }
        logged_dfs = read_tables(self._log, late_dfs, days)
        version_dfs = run_concurrently(
            spark, (partial(with_ids_of, logged_dfs[t], late_dfs[t]) for t in late_dfs)
        )
        with temporary_tables(spark) as materialize:
            affected_users_df = materialize(
                union_all(version_dfs).select("user_id").distinct(), "recounted-users"
            )
            user_lookup = UserLookup(affected_users_df)
            # A later version of a row may belong to another user, so filter by user only after cleaning.
            activity_df = facts.build_activity(
                *read_tables(self._trusted, sources, days).values()
            )
            recomputed_df = facts.user_daily_snapshot(
                user_lookup.rows_in(roster_df), user_lookup.rows_in(activity_df)
            )
            snapshot.rewrite(
                days,
                lambda df: replace_rows_by_key(
                    df, prepare_lookup_side(affected_users_df), recomputed_df
                ),
            )

    def _update_daily_stats(self, batch: RawBatch) -> None:
        """Recompute the days affected by the batch's transactions or by late level changes."""
        days = affected_days(self._log, batch, all_else_applied=True)
        if not days and self._lake.curated.holds(tables.DAILY_STATS):
            return
        with temporary_tables(self._lake.spark) as materialize:
            history_df = self._levels.history_for(
                source_transactions(self._log, days), days, materialize
            )
            transactions_df = source_transactions(self._trusted, days)
            stats_df = facts.daily_stats(
                transactions_df, build_level_intervals(history_df)
            )
            self._lake.curated.daily(tables.DAILY_STATS).replace(stats_df, days)
