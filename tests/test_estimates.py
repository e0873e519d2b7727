"""Tests for estimates and models against exact results, holdout outcomes and injected anomalies."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest

from tallyhouse import tables
from tallyhouse.models.clusters import cluster_users, fill_empty_clusters
from tallyhouse.models.lapse import predict_lapse
from tallyhouse.models.level_mix import project_level_mix
from tallyhouse.models.unusual import SIGNALS, score_withdrawals
from tallyhouse.plans import estimates
from tallyhouse.plans.inputs import curated_view
from tallyhouse.plans.model_sql import cast_to_double, build_extracts_query
from tallyhouse.views import intervals_for
from tests.support import (
    FakeRawSource,
    timestamp_on_day,
    day,
    make_df,
    get_executed_plan,
    run_sql,
    values,
)


@pytest.fixture(scope="module")
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_exact_query(folder, query):
    return run_sql(folder, build_extracts_query(query))[1]


def assert_counts_are_close(estimated_rows, exact_rows):
    actual, expected = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimated_rows, exact_rows)
    )
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[key] - count) <= max(2, 0.05 * count)
        for key, count in expected.items()
    )


def test_active_users_by_period(spark, folder):
    counts_sql = """
        SELECT period, date_trunc(period, date)::DATE, count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM user_daily_snapshot)
        GROUP BY ALL"""
    estimated_rows = values(estimates.approx_active_users_by_period(spark, folder))
    assert_counts_are_close(estimated_rows, run_exact_query(folder, counts_sql))


def test_segment_users_by_month(spark, folder):
    counts_sql = """
        SELECT date_trunc('month', event_date)::DATE, level, jurisdiction, count(DISTINCT user_id)
        FROM levelled GROUP BY ALL"""
    estimated_rows = values(estimates.approx_segment_users_by_month(spark, folder))
    assert_counts_are_close(estimated_rows, run_exact_query(folder, counts_sql))


def test_amount_quantiles_are_within_rank_tolerance(spark, folder):
    amounts_sql = f"""
        SELECT kind, currency, list({cast_to_double("amount")} ORDER BY amount)
        FROM facts WHERE amount IS NOT NULL GROUP BY ALL"""
    groups = {
        (kind, currency): amounts
        for kind, currency, amounts in run_exact_query(folder, amounts_sql)
    }
    for kind, currency, count, *actual in values(
        estimates.approx_amount_quantiles(spark, folder)
    ):
        amounts = groups.pop((kind, currency))
        assert count == len(amounts) and actual == sorted(actual)
        for quantile, value in zip((0.5, 0.9, 0.99), actual):
            assert bisect_left(amounts, value) <= (quantile + 0.005) * count + 1
            assert bisect_right(amounts, value) >= (quantile - 0.005) * count - 1
    assert not groups


def test_level_mix_matches_reference_markov_chain(spark, folder):
    month_ends = [date(2023, month, 1) - timedelta(days=1) for month in range(1, 9)]
    month_end_levels = defaultdict(lambda: defaultdict(dict))
    history = run_exact_query(
        folder, "SELECT event_date, jurisdiction, user_id, level FROM user_level"
    )
    for effective_date, jurisdiction, user, level in sorted(history):
        for month_end in (
            month_end for month_end in month_ends if effective_date <= month_end
        ):
            month_end_levels[jurisdiction][user][month_end] = level
    expected = {}
    for jurisdiction, users in month_end_levels.items():
        paths = [list(level_by_month.values()) for level_by_month in users.values()]
        levels = sorted({level for path in paths for level in path})
        transitions = Counter(
            transition for path in paths for transition in pairwise(path)
        )
        matrix = np.array(
            [[transitions[a, b] for b in levels] for a in levels], dtype=float
        )
        matrix += np.diag(matrix.sum(axis=1) == 0)
        shares = np.array(
            [np.mean([path[-1] == level for path in paths]) for level in levels]
        )
        for month in range(1, 13):
            shares = shares @ (matrix / matrix.sum(axis=1, keepdims=True))
            expected |= {
                (jurisdiction, month, level): s for level, s in zip(levels, shares)
            }
    actual = {
        row[:-1]: row[-1] for row in values(estimates.project_level_mix(spark, folder))
    }
    assert actual == pytest.approx(expected, abs=1e-12)


def test_level_mix_handles_many_levels_without_collect_list(spark):
    max_level = 500
    level_changes = [
        {
            "user_id": f"user{n}",
            "level": n + step,
            "event_timestamp": timestamp_on_day(1) + timedelta(31 * step),
        }
        for n in range(max_level)
        for step in (0, 1)
    ]
    intervals = intervals_for(FakeRawSource(spark, user_level=level_changes).curated)
    projected_df = project_level_mix(
        intervals, date(2023, 2, 1), month_ends=2, months_ahead=3
    )
    expected = {}
    for month in (1, 2, 3):
        user_counts = Counter(min(n + 1 + month, max_level) for n in range(max_level))
        expected |= {
            ("north", month, level): user_counts[level] / max_level
            for level in range(max_level + 1)
        }
    assert {row[:-1]: row[-1] for row in values(projected_df)} == pytest.approx(
        expected, abs=1e-12
    )
    assert "collect_list" not in get_executed_plan(projected_df)


def test_clusters_converge_with_low_inertia(spark, folder):
    rows = values(estimates.cluster_user_activity(spark, folder))
    totals_sql = """
        SELECT user_id, sum(qty_deposits), sum(qty_withdrawals), sum(qty_logins)
        FROM user_daily_snapshot GROUP BY ALL"""
    assert [row[:4] for row in rows] == sorted(run_exact_query(folder, totals_sql))
    points = np.log1p([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.98
    assert assigned_distances.sum() <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("distinct_points", [1, 5, 6])
def test_cluster_count_is_min_of_k_and_distinct_points(spark, distinct_points):
    rows = [
        (f"user{n}", day(1), 1 + n % distinct_points, 0, 0, True) for n in range(30)
    ]
    clustered_df = cluster_users(
        make_df(spark, tables.USER_DAILY_SNAPSHOT.columns, rows)
    )
    assignment = set(values(clustered_df, "qty_deposits", "cluster"))
    assert len(assignment) == distinct_points
    assert {cluster for _, cluster in assignment} == set(range(min(5, distinct_points)))


def test_empty_clusters_are_reseeded_until_all_are_used(spark):
    columns = dict.fromkeys(
        ["qty_deposits", "qty_withdrawals", "qty_logins", "count"], "bigint"
    )
    points_df = make_df(spark, columns, [(n, 0, 0, 1) for n in range(5)])
    centroids = fill_empty_clusters(points_df, [[99.0, 99.0, 99.0]] * 5, 5)
    assert sorted(centroid[0] for centroid in centroids) == pytest.approx(
        np.log1p(range(5))
    )


def area_under_curve(scores, labels):
    margins = scores[labels][:, None] - scores[~labels]
    return np.mean(margins > 0) + np.mean(margins == 0) / 2


def test_lapse_model_beats_baselines_on_holdout_month(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    outcomes_sql = """
        SELECT user_id, count(*) FILTER (date BETWEEN '2023-06-01' AND '2023-06-30') AS days,
            count(*) FILTER (date BETWEEN '2023-07-01' AND '2023-07-30') = 0
        FROM user_daily_snapshot GROUP BY ALL HAVING days > 0"""
    observed = sorted(run_exact_query(folder, outcomes_sql))
    predicted = values(estimates.predict_user_lapse(spark, folder))
    assert [row[:2] for row in predicted] == [row[:2] for row in observed]
    active_days, lapsed = (
        np.array([row[index] for row in observed]) for index in (1, 2)
    )
    probabilities = np.array([row[2] for row in predicted])
    assert area_under_curve(probabilities, lapsed) > area_under_curve(
        -active_days, lapsed
    )
    assert np.mean((probabilities - lapsed) ** 2) < np.var(lapsed)


def test_lapse_model_has_no_future_data_leakage(spark, sample_dir):
    snapshot_df = curated_view(spark, sample_dir).read(tables.USER_DAILY_SNAPSHOT)
    with_future, without_future = (
        dict(
            values(predict_lapse(df, date(2023, 6, 30)), "user_id", "lapse_probability")
        )
        for df in (snapshot_df, snapshot_df.where("date <= '2023-06-30'"))
    )
    assert with_future == pytest.approx(without_future, abs=1e-5)


def test_lapse_probability_defaults_to_half_without_history(spark):
    snapshot_df = FakeRawSource(spark, event=[{}]).curated.read(
        tables.USER_DAILY_SNAPSHOT
    )
    assert values(predict_lapse(snapshot_df, day(5))) == [("ann", 1, 0.5)]


def compute_withdrawal_scores(curated):
    return score_withdrawals(
        curated.read(tables.FACT_WITHDRAWAL),
        curated.read(tables.FACT_DEPOSIT),
        curated.trusted.read(tables.EVENT),
        intervals_for(curated),
    )


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    baseline = [
        {"event_timestamp": timestamp_on_day(n, "12:05:00"), "amount": 95 + n}
        for n in range(1, 21)
    ]
    anomalies = {
        "amount": {
            "id": 101,
            "event_timestamp": timestamp_on_day(5, "12:05:00"),
            "amount": 90_000,
        },
        "interface": {
            "id": 102,
            "event_timestamp": timestamp_on_day(6, "12:05:00"),
            "interface": "api",
        },
        "login": {"id": 103, "event_timestamp": timestamp_on_day(30)},
        "funding": {
            "id": 104,
            "event_timestamp": timestamp_on_day(7, "12:05:00"),
            "currency": "BTC",
        },
    }
    curated = FakeRawSource(
        spark,
        event=[{"event_timestamp": timestamp_on_day(n)} for n in range(1, 21)],
        deposit=[{"amount": 1_000_000}],
        user_level=[{}],
        withdrawal=baseline
        + [{"amount": 100, **record} for record in anomalies.values()],
    ).curated
    top_rows = values(compute_withdrawal_scores(curated), "score", "id", "main_reason")[
        -len(anomalies) :
    ]
    assert {reason: n for _, n, reason in top_rows} == {
        r: row["id"] for r, row in anomalies.items()
    }


def test_same_deviation_scores_lower_with_smaller_sample(spark):
    small_sample = [{"currency": "BTC", "amount": amount} for amount in (1000, 1)]
    large_sample = [{"amount": amount} for amount in [1000] + [1] * 20]
    scored_df = compute_withdrawal_scores(
        FakeRawSource(spark, withdrawal=small_sample + large_sample).curated
    ).where("amount = 1000")
    amount_scores = dict(values(scored_df, "currency", "amount_score"))
    assert 0 < amount_scores["BTC"] < amount_scores["EUR"] / 4


def test_every_withdrawal_gets_one_finite_score(spark, folder):
    score_columns = [f"{name}_score" for name in SIGNALS]
    rows = values(
        estimates.score_unusual_withdrawals(spark, folder),
        "id",
        "score",
        *score_columns,
    )
    assert [row[:1] for row in rows] == sorted(
        run_exact_query(folder, "SELECT id FROM withdrawal")
    )
    scores = np.array([row[1:] for row in rows], dtype=float)
    assert np.isfinite(scores).all() and (scores >= 0).all()
    assert scores[:, 0] == pytest.approx(scores[:, 1:].sum(axis=1), abs=1e-5)
