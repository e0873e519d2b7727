"""Scratch space on shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import Location, StagingFolder

Materializer = Callable[[DataFrame, str], DataFrame]


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh path under `spark.checkpoint.dir`.

    Only a local session may leave that setting out. It gets a temporary folder, which is removed
    when the process ends.
    """
    return f"{_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def _scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = _temporary_root().name
    return root.rstrip("/")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a scratch table and read it back, truncating the lineage."""
    return _write_and_read_back(
        rows, Location(rows.sparkSession, scratch_folder(rows.sparkSession, purpose))
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    folder = StagingFolder(Location(spark, _scratch_root(spark)))
    try:
        yield lambda rows, purpose: _write_and_read_back(
            rows, folder / f"{purpose}-{uuid.uuid4().hex}"
        )
    finally:
        folder.remove()


def _write_and_read_back(rows: DataFrame, target: Location) -> DataFrame:
    target.writer(rows).parquet(target.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(target.path)


@cache
def _temporary_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)
