"""Anomaly scoring of withdrawals against user and segment baselines.

User baselines are leave-one-out, so a withdrawal cannot mask its own anomaly. A user with little
history is scored mostly against their segment, which acts as a prior worth `PRIOR_WEIGHT`
additional withdrawals. Each signal is a surprisal in nats, so the signals are additive.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    xxhash64,
)

from tallyhouse.functions.measures import total
from tallyhouse.operators.frames import latest
from tallyhouse.operators.joins import group_for_join, salted_join
from tallyhouse.operators.levels import with_levels_by_day
from tallyhouse.operators.logins import with_last_login
from tallyhouse.sources.scratch import materialize

PRIOR_WEIGHT = 3.0
SIGNALS = ("amount", "funding", "interface", "login")

# Log-scale variance floor. Without it, a fixed recurring amount would make any other look extreme.
_MIN_VARIANCE = 0.25
# Real behaviour has heavier tails than a normal distribution, regardless of sample size.
_MAX_DEGREES_OF_FREEDOM = 30
_CATEGORICAL_FEATURES = ("currency", "interface", "login_kind")
# Maps each numeric feature to the grouping columns within which its values are comparable.
_NUMERIC_FEATURES = {"size": ("currency",), "wait": ()}

# Maps each baseline statistic's name to the column it sums and the features it is grouped by.
Scopes = Mapping[str, tuple[str, tuple[str, ...]]]


def score_withdrawals(
    withdrawals: DataFrame, deposits: DataFrame, events: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Score each withdrawal on four signals. `score` sums them; `main_reason` names the largest.

    - `amount_score`: the amount is far from the baseline for its currency.
    - `funding_score`: it exceeds the user's cumulative deposits in that currency as of that day.
    - `interface_score`: it was made through a rarely used interface.
    - `login_score`: the preceding login is of a rare type, or unusually old or recent.
    """
    # Each step reads its input twice, once to aggregate it and once to join the result back.
    enriched = materialize(
        _with_day_context(withdrawals, deposits, intervals), "day-context"
    )
    features = materialize(
        with_last_login(enriched, events), "login-context"
    ).withColumns(
        {
            "segment": concat_ws(":", "level", "jurisdiction"),
            "login_kind": coalesce("login_name", lit("")),
            "size": log(F.abs(col("amount").cast("double"))),
            "wait": log1p("seconds_since_login"),
        }
    )
    with_baselines = features
    for entity_col in ("user_id", "segment"):
        with_baselines = _with_baseline_stats(with_baselines, features, entity_col)

    amount = greatest(col("amount").cast("double"), lit(0.0))
    unfunded_share = 1 - try_divide(greatest(col("deposited"), lit(0)), amount)
    signals = {
        "amount": _deviation_score("size"),
        "funding": greatest(unfunded_share, lit(0.0)),
        "interface": _rarity_score("interface"),
        "login": _rarity_score("login_kind") + _deviation_score("wait"),
    }
    scores = [col(f"{name}_score") for name in SIGNALS]
    named_scores = [
        struct(s.alias("score"), lit(n).alias("name")) for n, s in zip(SIGNALS, scores)
    ]
    return with_baselines.withColumns(
        {f"{n}_score": F.round(signals[n], 6) for n in SIGNALS}
    ).select(
        "id",
        "user_id",
        "event_timestamp",
        "amount",
        "currency",
        "interface",
        "jurisdiction",
        "level",
        *scores,
        F.round(sum(scores), 6).alias("score"),
        greatest(*named_scores)["name"].alias("main_reason"),
    )


def _with_day_context(
    withdrawals: DataFrame, deposits: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Add the user's highest segment that day and running `deposited` total in the currency."""
    keys = ["user_id", "currency", "event_date"]
    transactions = withdrawals.select(*keys, lit(True).alias("withdrew")).unionByName(
        deposits.select(*keys, "amount"), allowMissingColumns=True
    )
    cumulative_window = Window.partitionBy("user_id", "currency").orderBy("event_date")
    daily_totals = group_for_join(transactions, keys).agg(
        total("amount").alias("amount"), F.count("withdrew").alias("count")
    )
    running_deposits = (
        daily_totals.repartition("user_id")
        .withColumn("deposited", F.sum("amount").over(cumulative_window))
        .where(col("count") > 0)
        .select(*keys, "count", "deposited", col("event_date").alias("date"))
    )
    with_levels = with_levels_by_day(running_deposits, intervals, "left").drop(
        "place_in_day"
    )
    context = latest(with_levels, keys, "level", "jurisdiction")
    return salted_join(
        withdrawals.drop("tx_status"),
        context.drop("date"),
        keys,
        "id",
        sizes=daily_totals,
    )


def _with_baseline_stats(df: DataFrame, population: DataFrame, owner: str) -> DataFrame:
    """Add `of_<owner>`: per-`owner` counts and sums from `population` for each row's categories."""
    keys = [owner, *_CATEGORICAL_FEATURES]
    aggs = {"count": F.count("*")}
    scopes = {
        "rows": ("count", ()),
        **{feature: ("count", (feature,)) for feature in _CATEGORICAL_FEATURES},
    }
    for numeric_feature, group_cols in _NUMERIC_FEATURES.items():
        for power in range(3):
            aggs[f"{numeric_feature}{power}"] = total(F.pow(numeric_feature, power))
            scopes[f"{numeric_feature}{power}"] = (
                f"{numeric_feature}{power}",
                group_cols,
            )
    cells = group_for_join(population, keys).agg(
        *(aggs[name].alias(name) for name in aggs)
    )
    if owner == "segment":
        cells = materialize(cells, "segment-cells")
    with_totals = (
        _sum_scopes_with_joins if owner == "segment" else _sum_scopes_with_windows
    )(cells, owner, scopes)
    baseline = struct(*(col(f"total_{name}").alias(name) for name in scopes))
    lookup = with_totals.select(*keys, "count", baseline.alias(f"of_{owner}"))
    return salted_join(df, lookup, keys, "id", sizes=cells)


def _sum_scopes_with_windows(cells: DataFrame, owner: str, scopes: Scopes) -> DataFrame:
    """Add scope totals using windows, for a high-cardinality `owner` with few cells per key."""
    totals = {
        f"total_{name}": F.sum(source_col).over(Window.partitionBy(owner, *group_cols))
        for name, (source_col, group_cols) in scopes.items()
    }
    return cells.repartition(owner).withColumns(totals)


def _sum_scopes_with_joins(cells: DataFrame, owner: str, scopes: Scopes) -> DataFrame:
    """Add scope totals using salted joins, to avoid skew when a few owners have many cells."""
    with_totals = cells.withColumn("cell", xxhash64(*_CATEGORICAL_FEATURES))
    for group_cols in dict.fromkeys(scope_cols for _, scope_cols in scopes.values()):
        totals = (
            F.sum(source_col).alias(f"total_{name}")
            for name, (source_col, scope_cols) in scopes.items()
            if scope_cols == group_cols
        )
        group_totals = group_for_join(cells, [owner, *group_cols]).agg(
            F.count("*").alias("count"), *totals
        )
        with_totals = salted_join(
            with_totals, group_totals, [owner, *group_cols], "cell"
        )
    return with_totals


def _rarity_score(feature: str) -> Column:
    """Return the negative log of the value's smoothed frequency in the user's other withdrawals."""
    user = col("of_user_id")
    segment = col("of_segment")
    prior = segment[feature] / segment["rows"]
    return log(
        (user["rows"] - 1 + PRIOR_WEIGHT) / (user[feature] - 1 + PRIOR_WEIGHT * prior)
    )


def _deviation_score(feature: str) -> Column:
    """Return a feature's surprisal under a Student's t distribution fitted to the baseline.

    For large samples this approximates half the squared z-score. Smaller samples make the same
    deviation weaker evidence. The score is zero if the value is null or has no baseline.
    """
    user, segment = (
        _leave_one_out_sums(baseline_col, feature)
        for baseline_col in ("of_user_id", "of_segment")
    )
    segment_weight = PRIOR_WEIGHT / greatest(segment[0], lit(PRIOR_WEIGHT))
    count, sum_values, sum_squares = (
        u + segment_weight * s for u, s in zip(user, segment)
    )
    mean = try_divide(sum_values, count)
    variance = greatest(
        try_divide(sum_squares, count) - mean * mean, lit(_MIN_VARIANCE)
    )
    dof = least(greatest(user[0], segment[0], lit(1)), lit(_MAX_DEGREES_OF_FREEDOM))
    z_squared = F.pow(col(feature) - mean, 2) / variance
    return coalesce((dof + 1) / 2 * log1p(z_squared / dof), lit(0.0))


def _leave_one_out_sums(baseline_col: str, feature: str) -> Sequence[Column]:
    """Return a feature's count, sum and sum of squares, excluding the current row."""
    return [
        col(baseline_col)[f"{feature}{power}"] - F.pow(feature, power)
        for power in range(3)
    ]
