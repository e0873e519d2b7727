"""Queries on the curated tables that answer the twelve standard business questions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if

from tallyhouse import tables
from tallyhouse.days import Days
from tallyhouse.functions.measures import total
from tallyhouse.functions.times import midnight
from tallyhouse.operators.frames import union_tagged

FREQUENT_DEPOSITS = 5


def active_users_on_day(snapshot: DataFrame, day: date) -> DataFrame:
    """Count the users who logged in or transacted on `day`, and the subset who transacted."""
    return snapshot.where(Days.on(day).covers("date")).agg(*_active_user_counts())


def active_users_by_day(snapshot: DataFrame) -> DataFrame:
    """Return the `active_users_on_day` counts for every day with activity, in ascending order."""
    return snapshot.groupBy("date").agg(*_active_user_counts()).orderBy("date")


def users_without_deposit(dim_user: DataFrame, deposits: DataFrame) -> DataFrame:
    """Return users with no row of any status in the deposit fact table."""
    return dim_user.join(deposits.select("user_id").distinct(), "user_id", "left_anti")


def current_user_levels(dim_user_jurisdiction: DataFrame) -> DataFrame:
    """Return the latest level per user and jurisdiction."""
    return dim_user_jurisdiction.select(*tables.DIM_USER_JURISDICTION.columns)


def frequent_depositors_to_date(
    deposits: DataFrame,
    day: date,
    threshold: int = FREQUENT_DEPOSITS,
    whole_day: bool = False,
) -> DataFrame:
    """Return users with over `threshold` deposits as of the start of `day` (end if `whole_day`)."""
    deposits_to_date = deposits.where(Days.through(day).covers("event_date"))
    if not whole_day:
        deposits_to_date = deposits_to_date.where(
            col("event_timestamp") <= midnight(day)
        )
    counts_by_user = deposits_to_date.groupBy("user_id").agg(
        count("*").alias("qty_deposits")
    )
    return counts_by_user.where(col("qty_deposits") > threshold)


def frequent_depositors_single_day(
    snapshot: DataFrame, min_deposits: int = FREQUENT_DEPOSITS
) -> DataFrame:
    """Return the (user, date) pairs with at least `min_deposits` deposits on that date."""
    return snapshot.where(col("qty_deposits") >= min_deposits).select("user_id", "date")


def user_last_login(dim_user: DataFrame, user_id: str | None = None) -> DataFrame:
    """Return the last login time for `user_id`, or for all users if it is omitted."""
    users = dim_user if user_id is None else dim_user.where(col("user_id") == user_id)
    return users.select("user_id", "last_login")


def logins_between_dates(snapshot: DataFrame, first: date, last: date) -> DataFrame:
    """Count logins per active user in an inclusive date range; 0 for users who only transacted."""
    in_range = snapshot.where(Days.between(first, last).covers("date"))
    return in_range.groupBy("user_id").agg(F.sum("qty_logins").alias("qty_logins"))


def currencies_from_stats(stats: DataFrame, kind: str, day: date) -> DataFrame:
    """Count currencies with a positive `deposit` or `withdrawal` total in any segment on `day`."""
    positive_totals = stats.where(
        Days.on(day).covers("date") & (col(f"total_{kind}_amount") > 0)
    )
    return positive_totals.agg(count_distinct("currency").alias("qty_currency"))


def currencies_from_fact(fact: DataFrame, day: date) -> DataFrame:
    """Count a transaction fact table's distinct currencies at the start of `day` and all day."""
    currencies = (
        fact.where(Days.on(day).covers("event_date"))
        .groupBy("currency")
        .agg(bool_or(col("event_timestamp") == midnight(day)).alias("at_midnight"))
    )
    return currencies.agg(
        count_if("at_midnight").alias("qty_currency"),
        count("*").alias("qty_currency_whole_day"),
    )


@dataclass(frozen=True)
class Parameters:
    """Query parameters for the standard questions."""

    day: date
    login_range: tuple[date, date]
    deposit_threshold: int = FREQUENT_DEPOSITS
    user_id: str | None = None
    whole_day: bool = False


# Each query takes a function that looks up tables by name (e.g. `spark.table`) and the parameters.
QUESTIONS: dict[str, Callable[[Callable[[str], DataFrame], Parameters], DataFrame]] = {
    "active_users_on_day": lambda t, p: active_users_on_day(
        t("user_daily_snapshot"), p.day
    ),
    "active_users_by_day": lambda t, p: active_users_by_day(t("user_daily_snapshot")),
    "users_without_deposit": lambda t, p: users_without_deposit(
        t("dim_user"), t("deposit")
    ),
    "current_user_levels": lambda t, p: current_user_levels(t("dim_user_jurisdiction")),
    "frequent_depositors_to_date": lambda t, p: frequent_depositors_to_date(
        t("deposit"), p.day, p.deposit_threshold, p.whole_day
    ),
    "frequent_depositors_single_day": lambda t, p: frequent_depositors_single_day(
        t("user_daily_snapshot"), p.deposit_threshold
    ),
    "user_last_login": lambda t, p: user_last_login(t("dim_user"), p.user_id),
    "logins_between_dates": lambda t, p: logins_between_dates(
        t("user_daily_snapshot"), *p.login_range
    ),
    "deposit_currencies_from_stats": lambda t, p: currencies_from_stats(
        t("daily_stats"), "deposit", p.day
    ),
    "deposit_currencies_from_fact": lambda t, p: currencies_from_fact(
        t("deposit"), p.day
    ),
    "withdrawal_currencies_from_stats": lambda t, p: currencies_from_stats(
        t("daily_stats"), "withdrawal", p.day
    ),
    "withdrawal_currencies_from_fact": lambda t, p: currencies_from_fact(
        t("withdrawal"), p.day
    ),
}
# These queries cover all dates, so they ignore the `day` and `login_range` parameters.
UNDATED_QUESTIONS = (
    "active_users_by_day",
    "users_without_deposit",
    "current_user_levels",
    "frequent_depositors_single_day",
    "user_last_login",
)


def summarize_answers(answers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and a control total of each question's answer, for comparing runs."""
    summaries = {
        question: answer.agg(
            count("*").alias("row_count"), _answer_total(answer).alias("total")
        )
        for question, answer in answers.items()
    }
    return union_tagged("question", summaries)


def _answer_total(answer: DataFrame) -> Column:
    """Sum the measure column, falling back to counting non-null logins, then distinct users."""
    measures = (
        "total_active_users",
        "current_level",
        "qty_deposits",
        "qty_logins",
        "qty_currency",
    )
    for measure in measures:
        if measure in answer.columns:
            return total(measure)
    return (
        count("last_login")
        if "last_login" in answer.columns
        else count_distinct("user_id")
    )


def _active_user_counts() -> list[Column]:
    return [
        count("*").alias("total_active_users"),
        count_if("is_active").alias("transacting_users"),
    ]
