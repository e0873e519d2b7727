"""Aggregates and predicates shared by the fact tables and reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

# Event names included in all login counts.
LOGIN_EVENTS = ("login", "2falogin", "login_api")
# Event names that update a user's `last_login`.
LAST_LOGIN_EVENTS = ("login",)


def is_kind(kind: str) -> Column:
    """Match activity rows of the given kind: `deposit`, `withdrawal` or `login`."""
    return expr(f"kind = '{kind}'")


def is_event(event_names: Iterable[str]) -> Column:
    """Match events whose name is exactly one of `event_names`."""
    return col("event_name").isin(*event_names)


def total(amount: Column | str) -> Column:
    """Return the exact sum of the non-null values, or zero if there are none."""
    return coalesce(F.sum(amount), lit(0))


def total_of(kind: str) -> Column:
    """Sum the amounts for one kind of transaction."""
    return total(expr(f"IF(kind = '{kind}', amount, NULL)"))


def net_total() -> Column:
    """Return deposits minus withdrawals.

    Sums signed amounts, because subtracting the two totals would lose a digit of decimal scale.
    """
    return total(expr("IF(kind = 'deposit', amount, -amount)"))
