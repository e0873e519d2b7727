"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
)

from tallyhouse.functions.times import month_start
from tallyhouse.operators.levels import with_levels

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def active_user_sketches(snapshot: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active users per day."""
    return snapshot.groupBy("date").agg(_user_sketch())


def active_users_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct users per day, week (from Monday) and month."""
    period_starts = {
        "day": col("date"),
        "week": trunc("date", "week"),
        "month": month_start("date"),
    }
    periods = [
        struct(lit(period).alias("period"), start.alias("period_start"))
        for period, start in period_starts.items()
    ]
    return (
        daily_sketches.select("users", inline(array(*periods)))
        .groupBy("period", "period_start")
        .agg(_combined_estimate())
    )


def segment_user_sketches(
    transactions: DataFrame, level_intervals: DataFrame
) -> DataFrame:
    """Build one HyperLogLog sketch of transacting users per day, level and jurisdiction."""
    user_days = transactions.select("user_id", "date").distinct()
    segments = with_levels(user_days, level_intervals).groupBy(
        "date", "level", "jurisdiction"
    )
    return segments.agg(_user_sketch())


def segment_users_by_month(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct transacting users per month and segment."""
    month = month_start("date").alias("month")
    return daily_sketches.groupBy(month, "level", "jurisdiction").agg(
        _combined_estimate()
    )


def amount_quantiles(transactions: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the median and upper quantiles of transaction amounts per kind and currency."""
    amount = col("amount").cast("double")
    estimates = percentile_approx(
        amount, list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        transactions.where(col("amount").isNotNull())
        .groupBy("kind", "currency")
        .agg(
            count("*").alias("amount_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def heavy_hitter_users(raw_events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the users who account for at least `min_share` of the rows with a user id.

    Map-side aggregation means a hot key shuffles only one row per task. The counts are
    exact, and the grand total reuses their shuffle instead of scanning the events again.
    """
    user_counts = (
        raw_events.where(col("user_id") != "")
        .groupBy("user_id")
        .agg(count("*").alias("approx_rows"))
    )
    total_count = user_counts.agg(F.sum("approx_rows")).scalar()
    return user_counts.where(col("approx_rows") / total_count >= min_share)


def _user_sketch() -> Column:
    return hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("users")


def _combined_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("users")).alias("approx_users")
