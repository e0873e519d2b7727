"""Sets of calendar days: the unit in which tables are read, cleaned, loaded and replaced."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Days:
    """Ascending, inclusive spans that do not touch. `date.min` and `date.max` are open ends."""

    spans: tuple[tuple[date, date], ...] = ()

    @classmethod
    def between(cls, first: date, last: date) -> Days:
        """Every day from `first` to `last`, both included."""
        first, last = _to_date(first), _to_date(last)
        if first > last:
            raise ValueError(f"The range starts on {first}, after its end on {last}")
        return cls(((first, last),))

    @classmethod
    def on(cls, day: date) -> Days:
        """One day."""
        return cls.between(day, day)

    @classmethod
    def through(cls, last: date) -> Days:
        """Every day up to and including `last`."""
        return cls.between(date.min, last)

    @classmethod
    def before(cls, day: date) -> Days:
        """Every day earlier than `day`."""
        return ~cls.since(day)

    @classmethod
    def since(cls, first: date) -> Days:
        """Every day from `first` onwards."""
        return cls.between(first, date.max)

    @classmethod
    def of(cls, days: Iterable[date]) -> Days:
        """The given days, in any order and with any repeats."""
        return cls.of_spans((day, day) for day in map(_to_date, days))

    @classmethod
    def found_in(cls, rows: DataFrame, column: str) -> Days:
        """The days that occur in a date column. Runs a job that returns one row per day."""
        return cls.of(
            day for (day,) in rows.select(column).dropna().distinct().collect()
        )

    @classmethod
    def parse(cls, text: str) -> Days:
        """The inverse of `str`."""
        spans = (span.split("/") for span in text.split())
        return cls.of_spans(
            (date.fromisoformat(a), date.fromisoformat(b)) for a, b in spans
        )

    @classmethod
    def of_spans(cls, spans: Iterable[tuple[date, date]]) -> Days:
        """The days of inclusive spans, which may overlap and come in any order."""
        joined: list[tuple[date, date]] = []
        for first, last in sorted(spans):
            if joined and first - joined[-1][1] <= _ONE_DAY:
                joined[-1] = (joined[-1][0], max(last, joined[-1][1]))
            else:
                joined.append((first, last))
        return cls(tuple(joined))

    @property
    def first(self) -> date:
        """The earliest day; `date.max` if there is none."""
        return self.spans[0][0] if self.spans else date.max

    @property
    def last(self) -> date:
        """The latest day; `date.min` if there is none."""
        return self.spans[-1][1] if self.spans else date.min

    @property
    def is_single(self) -> bool:
        """Whether this is exactly one day."""
        return self.first == self.last

    def from_month_starts(self) -> Days:
        """These days, with every span drawn back to the first of its month."""
        return self.of_spans((first.replace(day=1), last) for first, last in self.spans)

    def covers(self, column: str) -> Column:
        """A filter on a date column, in a form that prunes partitions and reaches the scan."""
        terms = []
        for first, last in self.spans:
            bounds = [f"`{column}` IS NOT NULL"]
            if first > date.min:
                bounds.append(f"`{column}` >= DATE'{first}'")
            if last < date.max:
                bounds.append(f"`{column}` <= DATE'{last}'")
            terms.append(" AND ".join(bounds))
        return expr(" OR ".join(terms) or "false")

    def __contains__(self, day: date) -> bool:
        return any(first <= day <= last for first, last in self.spans)

    def __iter__(self) -> Iterator[date]:
        for first, last in self.spans:
            yield from map(
                date.fromordinal, range(first.toordinal(), last.toordinal() + 1)
            )

    def __bool__(self) -> bool:
        return bool(self.spans)

    def __invert__(self) -> Days:
        starts = [last + _ONE_DAY for _, last in self.spans if last < date.max]
        ends = [first - _ONE_DAY for first, _ in self.spans if first > date.min]
        if date.min not in self:
            starts.insert(0, date.min)
        if date.max not in self:
            ends.append(date.max)
        return Days(tuple(zip(starts, ends)))

    def __or__(self, other: Days) -> Days:
        return self.of_spans(self.spans + other.spans)

    def __and__(self, other: Days) -> Days:
        return ~(~self | ~other)

    def __sub__(self, other: Days) -> Days:
        return self & ~other

    def __str__(self) -> str:
        return " ".join(f"{first}/{last}" for first, last in self.spans)


def _to_date(day: date) -> date:
    """Drop the time of a `datetime`, which cannot be compared with a plain date."""
    return date(day.year, day.month, day.day)


ALL_DAYS = Days.between(date.min, date.max)
NO_DAYS = Days()
