"""Lapse (churn) prediction for recently active users, trained on earlier periods."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from tallyhouse.days import Days
from tallyhouse.functions.measures import total
from tallyhouse.functions.times import day_literal
from tallyhouse.sources.scratch import materialize


def predict_lapse(
    snapshot: DataFrame, as_of: date, period_days: int = 30, training_periods: int = 3
) -> DataFrame:
    """Predict the probability that a user has no activity in the period after `as_of`.

    Only users active in the period ending on `as_of` are scored. A logistic regression is trained
    on cut-offs one or more periods earlier, so every training label is known by `as_of`. Later
    days are not read.
    """
    history = snapshot.where(Days.through(as_of).covers("date"))
    materialized = materialize(
        _build_examples(history, as_of, period_days, training_periods), "lapse-examples"
    )
    examples = materialized.withColumn("features", array_to_vector(col("features")))
    training = examples.where(col("periods_back") > 0)
    current = examples.where(col("periods_back") == 0)

    num_examples, num_lapsed = training.agg(count("*"), total("label")).first()
    if 0 < num_lapsed < num_examples:
        current = (
            LogisticRegression(regParam=0.01, tol=1e-5).fit(training).transform(current)
        )
        probability = vector_to_array(col("probability"))[1]
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        probability = lit((num_lapsed + 1) / (num_examples + 2))
    return current.select(
        "user_id", "active_days", F.round(probability, 6).alias("lapse_probability")
    )


def _build_examples(
    snapshot: DataFrame, as_of: date, period_days: int, training_periods: int
) -> DataFrame:
    """Build features and a label for each cut-off and each user active in the period before it."""
    # Days before the cut-off: 0 on the cut-off date and negative in the label period.
    age = col("age")
    is_past = age >= 0
    is_recent = age.between(0, period_days - 1)
    features = {
        "active_days": count_if(is_recent),
        "days_in_last_quarter": count_if(age.between(0, period_days // 4)),
        "days_in_period_before": count_if(
            age.between(period_days, 2 * period_days - 1)
        ),
        "days_ever": count_if(is_past),
        "transacting_days": count_if(is_recent & col("is_active")),
        "logins": total(when(is_recent, col("qty_logins"))),
        "days_since_last": F.min(when(is_past, age)),
        "days_since_first": F.max(age),
    }
    return (
        snapshot.withColumn(
            "periods_back", explode(lit(list(range(training_periods + 1))))
        )
        .withColumn(
            "age",
            datediff(day_literal(as_of), "date") - col("periods_back") * period_days,
        )
        .where(age >= -period_days)
        .groupBy("user_id", "periods_back")
        .agg(
            *(feature.alias(name) for name, feature in features.items()),
            bool_and(is_past).cast("double").alias("label"),
        )
        .where(col("active_days") > 0)
        .withColumn("features", array(*map(log1p, features)))
        .select("user_id", "periods_back", "active_days", "features", "label")
    )
