"""Landing to raw: partition the full CSV exports by date without cleaning them."""

from __future__ import annotations

from functools import partial

from tallyhouse.days import ALL_DAYS, Days
from tallyhouse.session import run_concurrently
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.landing import Exports
from tallyhouse.tables import SOURCE_TABLES, Table


def ingest_exports(lake: Lake, exports: Exports, days: Days = ALL_DAYS) -> None:
    """Ingest all five exports for `days`."""
    tasks = (
        partial(ingest_export, lake, exports, table, days) for table in SOURCE_TABLES
    )
    run_concurrently(lake.spark, tasks)


def ingest_export(
    lake: Lake, exports: Exports, table: Table, days: Days = ALL_DAYS
) -> None:
    """Write an export's records as strings, with their file order, partitioned by event date.

    Each date in the export overwrites its raw partition, so reruns are idempotent. Only malformed
    lines and records without a valid timestamp are dropped. The roster is unpartitioned and is
    overwritten in full.
    """
    if table.day_column:
        lake.raw.daily(table).write(exports.read(table, days))
    else:
        lake.raw.whole(table).replace(exports.read(table))
