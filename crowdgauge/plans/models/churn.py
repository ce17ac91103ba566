"""Churn prediction: the probability that a user is inactive over the prediction horizon."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.functions.dates import Day, day_literal, parse_day
from crowdgauge.plans.events import filter_not_null
from crowdgauge.sources.scratch import materialize

_LOOKBACK_DAYS = 24


def predict_churn(logs: DataFrame, today: Day, horizon_days: int = 14) -> DataFrame:
    """Return (user_id, last_log_date, churn_probability) from logs delivered up to `today`.

    The model trains on user features as of one horizon earlier, where labels are already known.
    If the training set has fewer than two classes, every user gets the smoothed base rate.
    """
    visits = materialize(
        filter_not_null(logs, "user_id")
        .filter(F.col("log_date") <= day_literal(today))
        .groupBy("user_id", "log_date")
        .agg(F.count("*").alias("events"))
    )
    training = materialize(
        _user_features_as_of(visits, parse_day(today) - dt.timedelta(days=horizon_days))
    )
    total, churned = training.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()

    users = _user_features_as_of(visits, today)
    probability = F.lit((churned + 1) / (total + 2))
    if 0 < churned < total:
        model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(training)
        users = model.transform(users)
        probability = vector_to_array("probability")[1]
    return users.select(
        "user_id", "last_log_date", probability.alias("churn_probability")
    )


def _user_features_as_of(visits: DataFrame, day: Day) -> DataFrame:
    """Build features for users seen on or before `day`; `label` is 1 if they have no later visit."""
    age = F.datediff(day_literal(day), "log_date")
    days_ago = F.when(age >= 0, age)
    recency = F.min(days_ago)
    tenure = F.least(F.max(days_ago) + 1, F.lit(_LOOKBACK_DAYS))
    active_days = F.count_if(days_ago < _LOOKBACK_DAYS)
    event_count = F.sum(F.when(days_ago < _LOOKBACK_DAYS, F.col("events")).otherwise(0))
    # Inactivity is a stronger churn signal for a daily user than for an occasional visitor.
    missed_visits = recency * active_days / F.greatest(tenure - recency, F.lit(1))
    features = (
        recency,
        tenure,
        F.count_if(days_ago < 7),
        active_days,
        event_count,
        missed_visits,
    )
    return (
        visits.groupBy("user_id")
        .agg(
            F.max(F.when(age >= 0, F.col("log_date"))).alias("last_log_date"),
            F.array(*map(F.log1p, features)).alias("measures"),
            (F.min(age) >= 0).cast("double").alias("label"),
        )
        .filter(F.isnotnull("last_log_date"))
        .select(
            "user_id",
            "last_log_date",
            array_to_vector("measures").alias("features"),
            "label",
        )
    )
