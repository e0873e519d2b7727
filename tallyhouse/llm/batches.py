"""Helpers for processing Arrow batches in size-limited chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2 << 20
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices totaling at most `max_size`. An oversized row gets its own."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        cutoff = np.searchsorted(
            end_offsets, end_offsets[start] - sizes[start] + max_size, side="right"
        )
        stop = max(int(cutoff), start + 1)
        yield slice(start, stop)
        start = stop


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], stops[i])` into one array."""
    lengths = stops - starts
    return np.repeat(stops - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def make_batch_udf(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF for a non-null string or array column.

    Each task calls `make_transform` once and applies the result to chunks of about `CHUNK_BYTES`.
    Spark holds two off-heap copies of each Arrow batch, so the session's batch size is capped at
    two chunks unless it has already been configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES, None) is None:
        conf.set(_BATCH_BYTES, 2 * CHUNK_BYTES)

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for values in batches:
            is_list = pa.types.is_list(values.type)
            lengths = (
                pc.list_value_length(values) if is_list else pc.binary_length(values)
            )
            for chunk in chunk_by_size(
                lengths.to_numpy(), CHUNK_BYTES // 4 if is_list else CHUNK_BYTES
            ):
                yield transform(values[chunk])

    return arrow_udf(transform_batches, return_type)
