"""K-means clustering of users by their deposit, withdrawal and login counts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col, log1p

from tallyhouse.operators.facts import SNAPSHOT_COUNTS
from tallyhouse.sources.scratch import materialize

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-3


def cluster_users(snapshot: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return each user's three activity totals and a `cluster` numbered from least to most active.

    The features are ln(1 + count) of each total. Many users share a feature vector, so the model
    is fitted to the distinct vectors weighted by user count: the same objective on far fewer rows.
    """
    sums = [F.sum(name).alias(name) for name in SNAPSHOT_COUNTS]
    user_totals = materialize(snapshot.groupBy("user_id").agg(*sums), "user-totals")
    points = user_totals.groupBy(*SNAPSHOT_COUNTS).count()
    centres = sorted(
        _fit_centres(points, num_clusters), key=lambda centre: (sum(centre), centre)
    )
    return user_totals.withColumn("cluster", _nearest_centre_index(centres))


def _fit_centres(points: DataFrame, num_clusters: int) -> list[list[float]]:
    first_points = points.select(*_log_features()).take(num_clusters + 1)
    if len(first_points) <= num_clusters:
        return list(map(list, first_points))
    kmeans = KMeans(
        k=num_clusters,
        weightCol="count",
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        seed=0,
    )
    # The default k-means|| initialization favours outliers and would waste a cluster on one bot.
    kmeans.setInitMode("random")
    model = kmeans.fit(
        points.withColumn("features", array_to_vector(array(*_log_features())))
    )
    centres = [centre.tolist() for centre in model.clusterCenters()]
    if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
        return centres
    return fill_empty_clusters(
        materialize(points, "activity-points"), centres, num_clusters
    )


def fill_empty_clusters(
    points: DataFrame, centres: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Continue k-means until it converges with no empty clusters.

    Requires at least `num_clusters` distinct points. An empty cluster is reseeded at the point
    farthest from its nearest centre. Every iteration reduces the sum of squared distances, so the
    loop terminates.
    """
    weighted_means = [F.sum(x * col("count")) / F.sum("count") for x in _log_features()]
    while True:
        cluster_means = sorted(
            points.groupBy(_nearest_centre_index(centres))
            .agg(*weighted_means)
            .collect()
        )
        new_centres = [mean for _, *mean in cluster_means]
        if (
            len(new_centres) == num_clusters
            and max(map(math.dist, centres, new_centres)) < _TOLERANCE
        ):
            return centres
        if len(new_centres) < num_clusters:
            farthest = points.orderBy(
                array_min(_squared_distances(new_centres)).desc(), *SNAPSHOT_COUNTS
            )
            new_centres.append(list(farthest.select(*_log_features()).first()))
        centres = new_centres


def _log_features() -> list[Column]:
    return [log1p(name) for name in SNAPSHOT_COUNTS]


def _squared_distances(centres: Sequence[Sequence[float]]) -> Column:
    squared = [
        sum((x - c) * (x - c) for x, c in zip(_log_features(), centre))
        for centre in centres
    ]
    return array(*squared).cast("array<double>")


def _nearest_centre_index(centres: Sequence[Sequence[float]]) -> Column:
    distances = _squared_distances(centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
