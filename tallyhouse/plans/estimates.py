"""Approximate and model-based queries: sketches, forecasts, clustering, prediction and scoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import tables
from tallyhouse.analytics import sketches
from tallyhouse.days import Days
from tallyhouse.jobs import publish
from tallyhouse.models import clusters, lapse, level_mix, unusual
from tallyhouse.plans.inputs import (
    as_report,
    curated_view,
    open_layers,
    create_scratch_lake,
)
from tallyhouse.sources.extracts import Extracts
from tallyhouse.views import fact_transactions, intervals_for


def approx_active_users_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write daily user sketches and use them to estimate daily, weekly and monthly active users."""
    lake = create_scratch_lake(spark)
    publish.publish_active_user_sketches(lake, curated_view(spark, source_dir))
    return sketches.active_users_by_period(
        lake.curated.read(tables.ACTIVE_USER_SKETCHES)
    )


def approx_segment_users_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write daily user sketches per segment and use them to estimate monthly distinct users."""
    lake = create_scratch_lake(spark)
    publish.publish_segment_user_sketches(lake, *open_layers(spark, source_dir))
    return sketches.segment_users_by_month(
        lake.curated.read(tables.SEGMENT_USER_SKETCHES)
    )


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of amounts per transaction type and currency."""
    return sketches.amount_quantiles(fact_transactions(curated_view(spark, source_dir)))


def approx_heavy_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find heavy hitters (high-volume automated users) in the raw event feed."""
    return sketches.heavy_hitter_users(Extracts(spark, source_dir).read(tables.EVENT))


def project_level_mix(
    spark: SparkSession, source_dir: str, last_month: date = date(2023, 7, 31)
) -> DataFrame:
    """Forecast each jurisdiction's level distribution for the twelve months after `last_month`."""
    return level_mix.project_level_mix(
        intervals_for(curated_view(spark, source_dir)), last_month
    )


def cluster_user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group users into five clusters by deposit, withdrawal and login activity."""
    return clusters.cluster_users(
        curated_view(spark, source_dir).read(tables.USER_DAILY_SNAPSHOT)
    )


def predict_user_lapse(
    spark: SparkSession, source_dir: str, as_of: date = date(2023, 6, 30)
) -> DataFrame:
    """Predict the 30-day churn probability for users active in the 30 days up to `as_of`."""
    snapshot = curated_view(spark, source_dir).read(
        tables.USER_DAILY_SNAPSHOT, Days.through(as_of)
    )
    return lapse.predict_lapse(snapshot, as_of)


def score_unusual_withdrawals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute an anomaly score for each withdrawal against its user and segment baselines."""
    trusted, curated = open_layers(spark, source_dir)
    scored = unusual.score_withdrawals(
        curated.read(tables.FACT_WITHDRAWAL),
        curated.read(tables.FACT_DEPOSIT),
        trusted.read(tables.EVENT),
        intervals_for(curated),
    )
    return as_report(scored)
