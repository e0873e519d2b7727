"""An as-of join from timestamped rows to each user's most recent login."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    get,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    struct,
    when,
)

from tallyhouse.functions.measures import LOGIN_EVENTS, is_event
from tallyhouse.functions.times import month_start, seconds_between
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import group_for_join, salted_join

_USER_TIMESTAMP_KEYS = ("user_id", "event_timestamp")
_USER_MONTH_KEYS = ["user_id", "month"]


def with_last_login(
    rows: DataFrame, events: DataFrame, login_events: Sequence[str] = LOGIN_EVENTS
) -> DataFrame:
    """Add `login_time`, `login_name` and `seconds_since_login` for the user's latest login.

    Matches the latest login at or before the row's timestamp, with no lookback limit. Ties within
    a second go to the later arrival. To avoid joining each row to all of a user's logins, both
    inputs are aggregated into one per-second timeline. Logins are forward-filled within each month,
    falling back to the last login of earlier months. This limits each window partition to one
    month of seconds, even for very active users.
    """
    login_names = lit(list(login_events))
    # Encode event names as integers so Spark can use hash aggregation instead of sort aggregation.
    logins = events.where(is_event(login_events)).select(
        *_USER_TIMESTAMP_KEYS,
        "seq",
        array_position(login_names, col("event_name")).cast("int").alias("name"),
    )
    timeline = group_for_join(
        union_all([logins, rows.select(*_USER_TIMESTAMP_KEYS)]), _USER_TIMESTAMP_KEYS
    ).agg(max_by("name", "seq").alias("name"), count_if(isnull("name")).alias("count"))
    matched_login = col("found")
    login_lookup = _forward_fill_logins(
        timeline.withColumn("month", month_start("event_timestamp"))
    ).select(
        *_USER_TIMESTAMP_KEYS,
        "count",
        matched_login["event_timestamp"].alias("login_time"),
        get(login_names, matched_login["name"] - 1).alias("login_name"),
    )
    return salted_join(
        rows, login_lookup, _USER_TIMESTAMP_KEYS, "id", sizes=timeline
    ).withColumn(
        "seconds_since_login",
        seconds_between(col("login_time"), col("event_timestamp")),
    )


def _forward_fill_logins(timeline: DataFrame) -> DataFrame:
    """Forward-fill the latest login into `found`, keeping only timestamps with rows to join."""
    login_time = when(isnotnull("name"), col("event_timestamp"))
    login = when(isnotnull("name"), struct("event_timestamp", "name"))
    latest_login = last(login, ignorenulls=True)
    start = Window.unboundedPreceding
    prior_months = Window.partitionBy("user_id").orderBy("month").rowsBetween(start, -1)
    month_to_date = (
        Window.partitionBy(_USER_MONTH_KEYS)
        .orderBy("event_timestamp")
        .rowsBetween(start, 0)
    )
    prior_logins = (
        timeline.groupBy(_USER_MONTH_KEYS)
        .agg(
            F.max(login_time).alias("event_timestamp"),
            max_by("name", login_time).alias("name"),
            F.sum("count").alias("count"),
        )
        .withColumn("before", latest_login.over(prior_months))
        .where("count > 0")
        .select(*_USER_MONTH_KEYS, "before")
    )
    return (
        timeline.withColumn("this_month", latest_login.over(month_to_date))
        .where("count > 0")
        .join(prior_logins, _USER_MONTH_KEYS)
        .withColumn("found", coalesce("this_month", "before"))
    )
