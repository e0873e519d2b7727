"""Build the star schema dimensions and the denormalized user profile table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    last_day,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    trunc,
    weekday,
    when,
)

from tallyhouse.functions.measures import (
    LAST_LOGIN_EVENTS,
    LOGIN_EVENTS,
    is_event,
    is_kind,
    total,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.levels import HOLDER
from tallyhouse.tables import USER_PROFILE


def dim_user(
    roster: DataFrame,
    events: DataFrame,
    login_events: Sequence[str] = LAST_LOGIN_EVENTS,
) -> DataFrame:
    """Return every roster user with their last login timestamp, or null if they have none."""
    logins = (
        events.where(is_event(login_events))
        .groupBy("user_id")
        .agg(_last_login(login_events))
    )
    return roster.select("user_id").join(logins, "user_id", "left")


def build_user_dimension_increment(
    roster: DataFrame,
    daily_events: DataFrame,
    login_events: Sequence[str] = LAST_LOGIN_EVENTS,
) -> DataFrame:
    """Build a daily increment of the user dimension: users who logged in or had no events.

    Users with only non-login events that day are deferred to a later increment.
    """
    users_with_events = daily_events.groupBy("user_id").agg(
        _last_login(login_events), lit(True).alias("seen")
    )
    return (
        roster.select("user_id")
        .join(users_with_events, "user_id", "left")
        .where(col("last_login").isNotNull() | col("seen").isNull())
        .drop("seen")
    )


def build_currency_dimension(transactions: DataFrame) -> DataFrame:
    """Return first and last use, transaction counts and distinct users per currency.

    Currency values are not normalized, so each spelling gets its own row.
    """
    return transactions.groupBy("currency").agg(
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
        count_if(is_kind("deposit")).alias("deposit_count"),
        count_if(is_kind("withdrawal")).alias("withdrawal_count"),
        count_distinct("user_id").alias("user_count"),
    )


def build_jurisdiction_dimension(levels: DataFrame) -> DataFrame:
    """Aggregate trusted level records into user counts and current level ranges per jurisdiction.

    `shared_users` counts the users who also have a level in another jurisdiction.
    """
    user_jurisdictions = levels.groupBy(*HOLDER).agg(
        F.min("event_timestamp").alias("first_seen"),
        max_by("level", struct("event_timestamp", "seq")).alias("current_level"),
    )
    return (
        user_jurisdictions.withColumn(
            "shared", count("*").over(Window.partitionBy("user_id")) > 1
        )
        .groupBy("jurisdiction")
        .agg(
            F.min("first_seen").alias("first_seen"),
            count("*").alias("user_count"),
            count_if("shared").alias("shared_users"),
            F.min("current_level").alias("lowest_level"),
            F.max("current_level").alias("highest_level"),
        )
    )


def build_date_dimension(transactions: DataFrame) -> DataFrame:
    """Build a gap-free calendar from the first transaction to the last, with daily counts."""
    daily_counts = transactions.groupBy("date").agg(
        count_if(is_kind("deposit")).alias("deposit_count"),
        count_if(is_kind("withdrawal")).alias("withdrawal_count"),
    )
    active_days = daily_counts.where(greatest("deposit_count", "withdrawal_count") > 0)
    calendar = active_days.agg(sequence(F.min("date"), F.max("date")).alias("days"))
    return (
        union_all([daily_counts, calendar.select(explode("days").alias("date"))])
        .groupBy("date")
        .agg(
            trunc("date", "week").alias("week_start"),
            trunc("date", "month").alias("month_start"),
            trunc("date", "quarter").alias("quarter_start"),
            (weekday("date") + 1).alias("iso_weekday"),
            (last_day("date") == col("date")).alias("is_month_end"),
            *(
                total(name).alias(name)
                for name in ("deposit_count", "withdrawal_count")
            ),
        )
    )


def build_user_profile(
    roster: DataFrame,
    events: DataFrame,
    transactions: DataFrame,
    current_levels: DataFrame,
) -> DataFrame:
    """Build one denormalized row per roster user, aggregating each input by user before joining.

    `main_currency` is the currency with the most transactions. Ties go to the lowest by code point.
    """
    login_stats = (
        events.where(is_event(LOGIN_EVENTS))
        .groupBy("user_id")
        .agg(_last_login(LAST_LOGIN_EVENTS), count("*").alias("qty_logins"))
    )
    currency_stats = transactions.groupBy("user_id", "currency").agg(
        count_if(is_kind("deposit")).alias("deposits"),
        count_if(is_kind("withdrawal")).alias("withdrawals"),
        F.min(when(is_kind("deposit"), col("event_timestamp"))).alias("first_deposit"),
    )
    currency_sort_key = struct(-(col("deposits") + col("withdrawals")), "currency")
    transaction_stats = currency_stats.groupBy("user_id").agg(
        F.sum("deposits").alias("qty_deposits"),
        F.sum("withdrawals").alias("qty_withdrawals"),
        F.min("first_deposit").alias("first_deposit"),
        min_by("currency", currency_sort_key).alias("main_currency"),
    )
    level_stats = current_levels.groupBy("user_id").agg(
        count("*").alias("jurisdiction_count"),
        F.max("current_level").alias("highest_level"),
    )
    return (
        roster.select("user_id")
        .join(login_stats, "user_id", "left")
        .join(transaction_stats, "user_id", "left")
        .join(level_stats, "user_id", "left")
        .fillna(
            0, ["qty_logins", "qty_deposits", "qty_withdrawals", "jurisdiction_count"]
        )
        .select(*USER_PROFILE.columns)
    )


def _last_login(login_events: Sequence[str]) -> Column:
    return F.max(when(is_event(login_events), col("event_timestamp"))).alias(
        "last_login"
    )
