"""Track a lake's load progress. Loads, batches and imports all update this state."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.days import ALL_DAYS, Days
from tallyhouse.operators.frames import union_all
from tallyhouse.sources.lake import Lake

_LOADED_DAYS = "_loaded_days"
_RECEIVED_BATCHES = "_received_batches"


def loaded_days(lake: Lake) -> Days:
    """Return the event dates whose latest load has completed."""
    return Days.parse((lake.curated.folder / _LOADED_DAYS).read_text())


def set_loaded_days(lake: Lake, days: Days) -> None:
    """Overwrite the set of dates marked as loaded."""
    (lake.curated.folder / _LOADED_DAYS).write_text(str(days))


def received_batches(lake: Lake) -> Days:
    """Return all batch dates through the high-water mark, the latest batch the lake may contain."""
    return Days.parse((lake.curated.folder / _RECEIVED_BATCHES).read_text())


def record_batch(lake: Lake, batch_date: date) -> None:
    """Advance the `received_batches` high-water mark to `batch_date`. It never moves backwards."""
    if batch_date not in received_batches(lake):
        (lake.curated.folder / _RECEIVED_BATCHES).write_text(
            str(Days.through(batch_date))
        )


def note_deliveries(
    lake: Lake, raw: Iterable[DataFrame], days: Days = ALL_DAYS
) -> None:
    """Record the latest `batch_date` in the raw rows for `days`, skipping inputs without it.

    The latest batch is rarely dated before `days.last`. Earlier batches are searched only if none
    is found on or after that date, so the scan usually skips their files.
    """
    batch_date_dfs = [
        df.select("batch_date") for df in raw if "batch_date" in df.columns
    ]
    if not batch_date_dfs:
        return
    likely_dates = Days.since(days.last) if days.last < date.max else ALL_DAYS
    for batch_dates in filter(None, (likely_dates, ~likely_dates)):
        batches_df = union_all(batch_date_dfs).where(batch_dates.covers("batch_date"))
        if latest_batch_date := batches_df.agg(F.max("batch_date")).first()[0]:
            record_batch(lake, latest_batch_date)
            return
