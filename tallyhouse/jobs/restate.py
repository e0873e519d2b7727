"""Restate stored tables when a batch contains late-arriving rows."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame

from tallyhouse.days import Days
from tallyhouse.jobs import load, progress
from tallyhouse.jobs.clean import clean_table
from tallyhouse.operators.cleaning import clean, has_key
from tallyhouse.operators.facts import build_transaction_fact
from tallyhouse.operators.frames import union_all, union_tables
from tallyhouse.operators.joins import IdLookup, UserLookup, prepare_lookup_side
from tallyhouse.operators.levels import find_days_within_spans, find_affected_spans
from tallyhouse.operators.merges import diff_rows, replace_rows_by_key
from tallyhouse.operators.sieve import sifted_latest
from tallyhouse.session import run_concurrently
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.scratch import materialize, temporary_tables
from tallyhouse.tables import (
    DAILY_STATS,
    DATED_SOURCES,
    DEPOSIT,
    EVENT,
    FACT_USER_LEVEL,
    SOURCE_TABLES,
    SOURCES_BY_TARGET,
    TRANSACTION_FACTS,
    USER_DAILY_SNAPSHOT,
    USER_LEVEL,
    WITHDRAWAL,
    Table,
    TableSource,
)
from tallyhouse.views import (
    CuratedView,
    TrustedView,
    cleaned_once,
    read_tables,
    source_transactions,
)


class RawBatch:
    """A batch of newly arrived, typed raw rows in one DataFrame, tagged with `table_name`.

    The constructor triggers a Spark job that collects one row per table and event date.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._days = (
            rows.select("table_name", "event_date").dropna().distinct().collect()
        )

    @classmethod
    def of_batch(
        cls, extracts: Extracts, batch_date: date, tables: Iterable[Table]
    ) -> RawBatch:
        """Read the rows of `tables` that were delivered on `batch_date`."""
        return cls(
            union_tables(read_tables(extracts.delivered(Days.on(batch_date)), tables))
        )

    def rows(self, table: Table) -> DataFrame:
        """Return the rows for `table`, dropping those with a missing key as they have no effect."""
        return self._rows.where(f"table_name = '{table.name}'").where(has_key(table))

    def days(self, *tables: Table) -> Days:
        """Return the event dates for which any of `tables` has rows."""
        table_names = {table.name for table in tables}
        return Days.of(day for name, day in self._days if name in table_names)

    @cached_property
    def level_users(self) -> UserLookup:
        """Lookup of the users with level records in this batch."""
        return UserLookup(self.rows(USER_LEVEL))


def apply_batch(lake: Lake, extracts: Extracts, batch_date: date) -> None:
    """Apply one batch to the trusted layer and all seven curated tables.

    The daily load processes one event date, whereas this processes every event date in a batch.
    The result matches a full load of all batches so far, except that last logins never regress.
    """
    _require_trusted_history(lake)
    raw = _record_batch_and_get_extracts(lake, extracts, batch_date)
    trusted = lake.trusted
    delivery = RawBatch.of_batch(extracts, batch_date, DATED_SOURCES)
    clean_tasks = (
        partial(clean_table, lake, raw, t, delivery.days(t)) for t in SOURCE_TABLES
    )
    stats_days, *_ = run_concurrently(
        lake.spark, [partial(affected_days, raw, delivery), *clean_tasks]
    )
    load_tasks = [
        partial(load.load_dim_user, lake, trusted, delivery.days(EVENT)),
        partial(
            load.load_snapshot,
            lake,
            trusted,
            delivery.days(*SOURCES_BY_TARGET[USER_DAILY_SNAPSHOT]),
        ),
        partial(
            load.load_segments, lake, trusted, delivery.days(USER_LEVEL), stats_days
        ),
        partial(refresh_transactions, lake, trusted, delivery, DEPOSIT),
        partial(refresh_transactions, lake, trusted, delivery, WITHDRAWAL),
    ]
    run_concurrently(lake.spark, load_tasks)


def refresh_transactions(
    lake: Lake, trusted: TableSource, delivery: RawBatch, source: Table
) -> None:
    """Recompute the delivered ids in the fact table for `source` from their full trusted history.

    Unlike a partition reload, this always places an id on its latest trusted date, which may be
    later or earlier than its current one. Only partitions containing these ids are rewritten.
    New partitions are loaded in full, so only ids that occur on other dates need a join.
    """
    days = delivery.days(source)
    if not days:
        return
    fact_table = lake.curated.daily(TRANSACTION_FACTS[source])
    fact_table.settle()
    new_days = days - fact_table.days()
    with cleaned_once(trusted, [source], new_days) as cleaned, temporary_tables(
        lake.spark
    ) as stage:
        new_df = cleaned.read(source, new_days)
        late_keys = (
            delivery.rows(source)
            .where(~new_days.covers("event_date"))
            .select(*source.key)
        )
        ids = stage(
            new_df.select("id").union(late_keys.select("id")).distinct(),
            "delivered-ids",
        )
        matched_keys = (
            IdLookup(ids).rows_in(trusted.read(source, ~new_days)).select(*source.key)
        )
        affected_keys = stage(late_keys.union(matched_keys), "known-ids")
        history_days = Days.found_in(affected_keys, "event_date")
        affected_ids = prepare_lookup_side(affected_keys.select("id").distinct())
        history_df = stage(
            trusted.read(source, history_days).join(affected_ids, "id", "left_semi"),
            "older-rows",
        )
        updates_df = build_transaction_fact(
            union_all([new_df, history_df]), sifted_latest
        )
        fact_table.rewrite(
            new_days | history_days,
            lambda df: replace_rows_by_key(df, affected_ids, updates_df),
        )


def restate_daily_stats(lake: Lake, extracts: Extracts, batch_date: date) -> DataFrame:
    """Apply one batch to the stored daily stats and return the changed rows.

    Only dates that the batch can affect are recomputed, using all rows delivered so far, and
    only partitions that changed are overwritten.
    """
    stats_table = lake.curated.daily(DAILY_STATS)
    raw = _record_batch_and_get_extracts(lake, extracts, batch_date)
    days = affected_days(
        raw, RawBatch.of_batch(extracts, batch_date, SOURCES_BY_TARGET[DAILY_STATS])
    )
    restated_df = materialize(
        CuratedView(TrustedView(raw)).read(DAILY_STATS, days), "restated-stats"
    )
    changes_df = materialize(
        diff_rows(stats_table.read(days), restated_df, DAILY_STATS.key), "stats-changes"
    )
    changed_days = Days.found_in(changes_df, "date")
    stats_table.replace(restated_df.where(changed_days.covers("date")), changed_days)
    return changes_df


def affected_days(
    raw: TableSource, delivery: RawBatch, all_else_applied: bool = False
) -> Days:
    """Return the dates whose stats a batch can change, given all `raw` rows received so far.

    A transaction affects its event date. A level record affects its user's transaction dates from
    its own date up to the user's next record. Raw transactions are used because an invalid row can
    supersede a valid one. If `all_else_applied` is set, the stats already reflect all other raw
    rows, so a record that only repeats a recent level is ignored. Earlier months are not read.
    """
    transaction_days = delivery.days(DEPOSIT, WITHDRAWAL)
    if not delivery.days(USER_LEVEL):
        return transaction_days
    search_days = Days.since(delivery.days(USER_LEVEL).first)
    candidate_days = Days.found_in(
        source_transactions(raw, search_days - transaction_days), "date"
    )
    if not candidate_days:
        return transaction_days
    # Later level records only affect dates that are already being restated.
    level_days = search_days.from_month_starts() & Days.through(candidate_days.last)
    batch_levels = USER_LEVEL.on_days(delivery.rows(USER_LEVEL), level_days)
    level_history = UserLookup(batch_levels).rows_in(raw.read(USER_LEVEL, level_days))
    other_levels = level_history.join(batch_levels.select("seq"), "seq", "left_anti")
    applied_levels = clean(other_levels, USER_LEVEL) if all_else_applied else None
    spans = find_affected_spans(
        clean(level_history, USER_LEVEL), batch_levels, applied_levels
    )
    with temporary_tables(raw.spark) as stage:
        spans = stage(spans, "level-spans")
        span_days = Days.of_spans(
            map(tuple, spans.groupBy("first").agg({"last": "max"}).collect())
        )
        if not span_days - transaction_days:
            return transaction_days
        return transaction_days | find_days_within_spans(
            source_transactions(raw, span_days - transaction_days), spans
        )


def _record_batch_and_get_extracts(
    lake: Lake, extracts: Extracts, batch_date: date
) -> Extracts:
    """Record a batch in the lake and return the extracts up to the latest recorded batch.

    Partitions are rebuilt from these rows, so an older batch never reverts a later batch or load.
    """
    progress.record_batch(lake, batch_date)
    return extracts.delivered(progress.received_batches(lake))


def _require_trusted_history(lake: Lake) -> None:
    """Raise if a fact table has partitions missing from the trusted layer, e.g. after an import."""
    for source, fact_table in {
        **TRANSACTION_FACTS,
        USER_LEVEL: FACT_USER_LEVEL,
    }.items():
        if (
            missing_days := lake.curated.daily(fact_table).days()
            - lake.trusted.daily(source).days()
        ):
            raise ValueError(
                f"{fact_table.name} has days that the trusted layer lacks. "
                f"Clean all stored days first, including {missing_days.first} to {missing_days.last}"
            )
