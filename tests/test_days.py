"""Tests that Days follows Python set semantics and filters rows accordingly."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse import ALL_DAYS, Days
from tests.support import day, make_df, values

day_sets = st.sets(st.dates(day(1), day(12)) | st.sampled_from([date.min, date.max]))


@settings(database=None, deadline=None)
@given(day_sets, day_sets)
def test_set_operations(left, right):
    a, b = Days.of(left), Days.of(right)
    assert list(a) == sorted(left)
    assert a | b == Days.of(left | right)
    assert a & b == Days.of(left & right)
    assert a - b == Days.of(left - right)
    assert a | ~a == ALL_DAYS
    assert Days.parse(str(a)) == a


def test_reversed_range_raises():
    with pytest.raises(ValueError):
        Days.between(day(2), day(1))


def test_datetime_is_truncated_to_date():
    assert Days.on(datetime(2023, 1, 2, 15)) == Days.on(day(2))


@pytest.mark.parametrize(
    "days",
    [
        Days(),
        ALL_DAYS,
        Days.through(day(2)),
        Days.of([day(1), day(3)]),
        ~Days.on(day(2)),
    ],
)
def test_covers_and_found_in_match_set_membership(spark, days):
    candidates = [date.min, day(1), day(2), day(3), date.max]
    df = make_df(spark, {"d": "date"}, [(d,) for d in [*candidates, None]])
    assert values(df.where(days.covers("d"))) == [(d,) for d in candidates if d in days]
    assert Days.found_in(df, "d") == Days.of(candidates)
