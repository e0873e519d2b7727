"""Markov chain projection of the level distribution in each jurisdiction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    explode,
    expr,
    first,
    last_day,
    lead,
    lit,
    posexplode,
    try_divide,
    when,
)

from tallyhouse.functions.times import day_literal
from tallyhouse.operators.levels import HOLDER
from tallyhouse.sources.scratch import materialize

_SEGMENT_KEYS = ["jurisdiction", "level"]
_SAME_LEVEL_CONDITION = "next_level = level"


def project_level_mix(
    intervals: DataFrame, last_month: date, month_ends: int = 8, months_ahead: int = 12
) -> DataFrame:
    """Project each level's expected share of users for the next `months_ahead` months.

    Transition probabilities are estimated from the levels held at the last `month_ends` month ends
    through `last_month`. A level with no observed outgoing transitions is an absorbing state.
    Users are first aggregated to counts per level pair. Each month then takes one join and one
    aggregation over those pairs, so a jurisdiction can have any number of levels.
    """
    outgoing_total = F.sum("moves").over(Window.partitionBy(_SEGMENT_KEYS))
    probability = coalesce(try_divide("moves", outgoing_total), lit(1.0))
    transition_counts = _count_level_transitions(intervals, last_month, month_ends)
    transitions = materialize(
        transition_counts.withColumn("chance", probability), "level-pairs"
    )
    mix = _build_initial_mix(transitions)
    for _ in range(months_ahead):
        mix = _project_next_month(mix, transitions)
    return (
        mix.select(*_SEGMENT_KEYS, posexplode("shares").alias("months_ahead", "share"))
        .where("months_ahead > 0")
        .select("jurisdiction", "months_ahead", "level", "share")
    )


def _count_level_transitions(
    intervals: DataFrame, last_month: date, month_ends: int
) -> DataFrame:
    """Count transitions (`moves`) from `level` to `next_level` between consecutive month ends.

    Every level gets a self-transition row, even if its count is zero. That row keeps the level in
    the projection and holds its user count (`users`) at the last month end.
    """
    end_dates = [
        last_day(add_months(day_literal(last_month), -offset))
        for offset in range(month_ends)
    ]
    month_end = col("month_end")
    next_level = lead("level").over(Window.partitionBy(*HOLDER).orderBy("month_end"))
    stack_expr = "stack(2, later, true, false, level, false, later IS NULL)"
    return (
        intervals.withColumn("month_end", explode(array(*end_dates)))
        .where(
            (month_end >= col("valid_from"))
            & coalesce(month_end < col("valid_to"), lit(True))
        )
        .withColumn("later", next_level)
        .selectExpr(*_SEGMENT_KEYS, f"{stack_expr} AS (next_level, is_move, is_last)")
        .where("next_level IS NOT NULL")
        .groupBy(*_SEGMENT_KEYS, "next_level")
        .agg(count_if("is_move").alias("moves"), count_if("is_last").alias("users"))
    )


def _build_initial_mix(transitions: DataFrame) -> DataFrame:
    """Return one row per segment, with `shares` initialized to its share at the last month end."""
    totals = transitions.groupBy("jurisdiction").agg(F.sum("users").alias("all_users"))
    shares = array(col("users") / col("all_users")).alias("shares")
    return (
        transitions.where(_SAME_LEVEL_CONDITION)
        .join(totals, "jurisdiction")
        .select(*_SEGMENT_KEYS, shares)
    )


def _project_next_month(mix: DataFrame, transitions: DataFrame) -> DataFrame:
    """Apply one Markov step and append the resulting share to each segment's `shares`."""
    share_history = first(
        when(expr(_SAME_LEVEL_CONDITION), col("shares")), ignorenulls=True
    )
    next_share = F.sum(element_at("shares", -1) * col("chance"))
    return (
        mix.join(transitions, _SEGMENT_KEYS)
        .groupBy("jurisdiction", "next_level")
        .agg(concat(share_history, array(next_share)).alias("shares"))
        .withColumnRenamed("next_level", "level")
    )
