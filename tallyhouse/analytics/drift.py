"""Measure how the warehouse drifts if rows arriving after their event date are never applied.

Each source is read and cleaned once for both scenarios. A row is flagged `old` if it is trusted
when late rows are excluded, and `new` if it is trusted when they are included. A single aggregation
then computes both versions of a table's row, and only the few that differ are passed downstream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    col,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from tallyhouse import tables
from tallyhouse.analytics.audits import count_changes
from tallyhouse.functions.measures import (
    LAST_LOGIN_EVENTS,
    LOGIN_EVENTS,
    is_event,
    is_kind,
)
from tallyhouse.functions.times import truncate_to_seconds
from tallyhouse.operators.cleaning import has_key, cast_and_validate
from tallyhouse.operators.facts import SNAPSHOT_COUNTS, build_activity, daily_stats
from tallyhouse.operators.levels import (
    HOLDER,
    build_level_history,
    build_level_intervals,
)
from tallyhouse.operators.merges import diff_rows, classify_change
from tallyhouse.operators.sieve import bloom_filter_by_keys
from tallyhouse.session import run_concurrently
from tallyhouse.sources.extracts import ON_TIME, Extracts
from tallyhouse.sources.scratch import materialize
from tallyhouse.tables import Table
from tallyhouse.views import TrustedView

_SIDES = ("old", "new")


def late_row_drift(extracts: Extracts) -> DataFrame:
    """Count the inserts, updates and deletes caused by late rows, per curated table and day."""

    def materialize_flagged(table: Table) -> DataFrame:
        df = flag_row_versions(extracts.read(table), table)
        if table == tables.EVENT:
            df = df.where(is_event(LOGIN_EVENTS + LAST_LOGIN_EVENTS)).drop("id", "seq")
        return materialize(df, f"marked-{table.name}")

    jobs = (partial(materialize_flagged, table) for table in tables.DATED_SOURCES)
    events, deposits, withdrawals, levels = run_concurrently(extracts.spark, jobs)
    roster = TrustedView(extracts).read(tables.ROSTER)

    def make_latest_agg(value: Column) -> Callable[[Column], Column]:
        return lambda side: max_by(value, when(side, struct("event_timestamp", "seq")))

    def count_activity(side: Column) -> Column:
        counts = (count_if(side & is_kind(kind)) for kind in SNAPSHOT_COUNTS.values())
        return when(bool_or(side), array(*counts))

    def build_stats(side: str) -> DataFrame:
        intervals = build_level_intervals(build_level_history(levels.where(side)))
        return daily_stats(build_activity(deposits, withdrawals).where(side), intervals)

    event_time = col("event_timestamp")
    logins = events.where(is_event(LAST_LOGIN_EVENTS))
    user_changes = _changed_keys(
        logins, ["user_id"], lambda side: F.max(when(side, event_time))
    )
    # Roster users have a dimension row even without a login, so every change is an update.
    user_changes = user_changes.withColumn("change", lit("update"))
    snapshot_changes = _changed_keys(
        build_activity(deposits, withdrawals, events),
        ["user_id", "date"],
        count_activity,
    )
    daily_level_agg = make_latest_agg(struct("level", event_time))
    return count_changes(
        {
            tables.DIM_USER: user_changes.join(roster, "user_id", "left_semi"),
            tables.DIM_USER_JURISDICTION: _changed_keys(
                levels, HOLDER, make_latest_agg(col("level"))
            ),
            tables.FACT_DEPOSIT: _fact_changes(deposits, tables.DEPOSIT),
            tables.FACT_WITHDRAWAL: _fact_changes(withdrawals, tables.WITHDRAWAL),
            tables.FACT_USER_LEVEL: _changed_keys(
                levels, tables.FACT_USER_LEVEL.key, daily_level_agg
            ),
            tables.USER_DAILY_SNAPSHOT: snapshot_changes.join(
                roster, "user_id", "left_semi"
            ),
            tables.DAILY_STATS: diff_rows(
                *map(build_stats, _SIDES), tables.DAILY_STATS.key
            ),
        }
    )


def flag_row_versions(raw: DataFrame, table: Table) -> DataFrame:
    """Return rows flagged as trusted without late data (`old`), with it (`new`), or both."""
    keyed = cast_and_validate(raw, table).where(has_key(table))
    non_key_cols = [name for name in table.stored_columns if name not in table.key]
    version = struct("seq", "bad_field", *non_key_cols)
    is_on_time = expr(f"({ON_TIME}) IS TRUE")
    latest_versions = keyed.groupBy(*table.key).agg(
        F.max(when(is_on_time, version)).alias("on_time"),
        F.max(when(~is_on_time, version)).alias("late"),
    )
    return (
        latest_versions.selectExpr(
            "*", "posexplode(array(on_time, late)) AS (place, copy)"
        )
        .selectExpr(
            *table.key,
            "copy.*",
            "place = 0 AND copy IS NOT NULL AS old",
            "copy.seq = greatest(on_time.seq, late.seq) AS new",
        )
        .where("bad_field IS NULL AND (old OR new)")
        .withColumn("event_timestamp", truncate_to_seconds(col("event_timestamp")))
        .select(*table.sequenced().stored_columns, *_SIDES)
    )


def _changed_keys(
    rows: DataFrame, key: Sequence[str], agg_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return the keys whose `agg_fn` result differs between `old` and `new`, with the `change`.

    A key whose rows are all flagged both `old` and `new` cannot differ, so most keys are filtered
    out before the shuffle.
    """
    old, new = map(col, _SIDES)
    affected = bloom_filter_by_keys(rows, rows.where(~old.eqNullSafe(new)), key)
    aggregated = affected.groupBy(*key).agg(
        *(agg_fn(col(side)).alias(side) for side in _SIDES)
    )
    return aggregated.where(~old.eqNullSafe(new)).withColumn(
        "change", classify_change(old, new)
    )


def _fact_changes(rows: DataFrame, table: Table) -> DataFrame:
    """Classify fact changes. A date change is a delete on one day and an insert on another."""
    record = struct("event_date", *table.columns)
    changed_ids = _changed_keys(rows, ["id"], lambda side: F.max(when(side, record)))
    event_dates = array_distinct(
        array_compact(array("old.event_date", "new.event_date"))
    )
    old, new = (
        when(col(f"{side}.event_date") == col("event_date"), 1) for side in _SIDES
    )
    daily_changes = changed_ids.withColumn("event_date", explode(event_dates))
    return daily_changes.withColumn("change", classify_change(old, new))
