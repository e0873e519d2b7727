"""Load an updated roster and backfill the earlier activity of newly listed users."""

from __future__ import annotations

from tallyhouse.days import Days
from tallyhouse.jobs.clean import clean_table
from tallyhouse.operators.dimensions import dim_user
from tallyhouse.operators.facts import build_activity, user_daily_snapshot
from tallyhouse.operators.joins import UserLookup
from tallyhouse.operators.merges import merge_last_logins, replace_rows_by_key
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.scratch import materialize
from tallyhouse.tables import (
    DEPOSIT,
    DIM_USER,
    EVENT,
    ROSTER,
    USER_DAILY_SNAPSHOT,
    WITHDRAWAL,
    TableSource,
)
from tallyhouse.views import read_tables


def update_roster(lake: Lake, raw: TableSource) -> None:
    """Load the roster from `raw` and backfill last logins and daily snapshots for new users.

    New users are those missing from `dim_user`, so run this before any load with the new roster.
    Existing users are unchanged, and only partitions with new-user activity are rewritten. The
    dimension is written last, so retrying an interrupted run finds the same users.
    """
    history = read_tables(lake.trusted.strict(), (DEPOSIT, WITHDRAWAL, EVENT))
    dimension = lake.curated.whole(DIM_USER)
    existing_users = dimension.read()
    clean_table(lake, raw, ROSTER)
    roster_users = lake.trusted.read(ROSTER).select("user_id")
    new_users = materialize(
        roster_users.join(existing_users, "user_id", "left_anti"), "new-users"
    )
    if not (lookup := UserLookup(new_users)):
        return

    deposits, withdrawals, events = map(lookup.rows_in, history.values())
    activity_df = build_activity(deposits, withdrawals, events)
    snapshot_df = materialize(
        user_daily_snapshot(new_users, activity_df), "new-user-days"
    )
    lake.curated.daily(USER_DAILY_SNAPSHOT).rewrite(
        Days.found_in(snapshot_df, "date"),
        lambda df: replace_rows_by_key(df, new_users, snapshot_df),
    )
    dimension.merge(dim_user(new_users, events), merge_last_logins)
