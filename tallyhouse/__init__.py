"""A warehouse of users, deposits, withdrawals and account levels, built on Apache Spark."""

from tallyhouse.days import ALL_DAYS, Days
from tallyhouse.session import create_session
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.landing import Exports
from tallyhouse.views import Frames

__all__ = [
    "ALL_DAYS",
    "Days",
    "Exports",
    "Extracts",
    "Frames",
    "Lake",
    "create_session",
]
