"""Train and apply the models on a data directory. Any output is written to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.functions.dates import day_literal
from crowdgauge.operators.cleaning import nullify_missing
from crowdgauge.plans.models import (
    churn,
    classifier,
    forecast,
    recommendations,
    segments,
    topics,
    upvotes,
)
from crowdgauge.plans.profiling.queries import OUTCOME_COLUMN, RESPONDENT_ID_COLUMN
from crowdgauge.plans.warehouse.queries import LAST_DAY
from crowdgauge.sources.scratch import scratch_path, store
from crowdgauge.sources.tables import read_table


def segment_listeners(
    spark: SparkSession, data_dir: str, means_path: str | None = None
) -> DataFrame:
    """Cluster listeners into eight segments, and store each segment's mean category shares."""
    segmentation = segments.segment_listeners(
        read_table(spark, data_dir, "activity_logs"),
        read_table(spark, data_dir, "content_metadata"),
    )
    store(segmentation.means, means_path or scratch_path(spark, "segment_means"))
    return segmentation.listeners


def recommend_content(
    spark: SparkSession, data_dir: str, today: str = LAST_DAY
) -> DataFrame:
    """Recommend ten unplayed items to each listener, using plays with `log_date` up to `today`."""
    logs = read_table(spark, data_dir, "activity_logs")
    return recommendations.recommend(
        logs.filter(F.col("log_date") <= day_literal(today))
    )


def predict_churn(
    spark: SparkSession, data_dir: str, today: str = LAST_DAY
) -> DataFrame:
    """Predict each user's probability of being inactive for the two weeks after `today`."""
    return churn.predict_churn(read_table(spark, data_dir, "activity_logs"), today)


def predict_productivity(
    spark: SparkSession, data_dir: str, first_new_wave: int = 4
) -> DataFrame:
    """Train on survey waves before `first_new_wave`; predict productivity change for the rest."""
    responses = nullify_missing(
        read_table(spark, data_dir, "employee_survey", spread=True)
    )
    is_new_wave = F.col("survey_wave") >= first_new_wave
    feature_cols = responses.drop(
        RESPONDENT_ID_COLUMN, "survey_wave", OUTCOME_COLUMN
    ).columns
    predictions = classifier.predict_label(
        responses.filter(~is_new_wave),
        responses.filter(is_new_wave),
        feature_cols,
        OUTCOME_COLUMN,
    )
    return predictions.select(
        RESPONDENT_ID_COLUMN, F.col(OUTCOME_COLUMN).alias("actual"), "predicted"
    )


def predict_upvotes(
    spark: SparkSession, data_dir: str, split_day: str = "2024-02-01"
) -> DataFrame:
    """Train on posts created before `split_day`, and predict upvotes for the rest."""
    return upvotes.predict_upvotes(
        read_table(spark, data_dir, "forum_posts"), split_day
    )


def forecast_interest(
    spark: SparkSession, data_dir: str, last_week: str = "2024-01-14"
) -> DataFrame:
    """Forecast the twelve weeks after `last_week` for every market and keyword."""
    return forecast.forecast_interest(
        read_table(spark, data_dir, "interest_over_time"), last_week
    )


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model and return each post's topic shares, with each topic's top words."""
    submissions = read_table(spark, data_dir, "forum_posts")
    return topics.fit_post_topics(
        submissions, read_table(spark, data_dir, "stop_words")
    ).joined()
