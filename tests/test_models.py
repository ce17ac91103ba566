"""Tests for the models, including evaluation on held-out data."""

import datetime as dt
import pickle
import time
import timeit
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from crowdgauge.plans.models import (
    classifier,
    lda,
    queries,
    recommendations,
    segments,
    upvotes,
)
from crowdgauge.plans.models.forecast import forecast_interest
from crowdgauge.plans.models.topics import fit_post_topics
from crowdgauge.schemas import SUBMISSION
from crowdgauge.sources.tables import read_table, table_path
from tests.comparison import assert_rows, connect, collect_sorted_rows
from tests.tables import make_event, logs, table


def query_to_pandas(data_dir, sql) -> pd.DataFrame:
    result = connect(data_dir).sql(sql)
    return pd.DataFrame(result.fetchall(), columns=result.columns)


def test_segments_are_compact_and_centroids_are_written(spark, medium_dir, tmp_path):
    counts = query_to_pandas(
        medium_dir,
        """SELECT user_id, category, count(*) AS n
           FROM activity_logs JOIN (SELECT DISTINCT content_id, category FROM content_metadata)
           USING (content_id)
           WHERE action = 'play' AND user_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL""",
    )
    counts = counts.pivot(index="user_id", columns="category", values="n").fillna(0)
    result = queries.segment_listeners(spark, medium_dir, str(tmp_path)).toPandas()
    result = result.set_index("user_id").sort_index()
    shares = counts.div(counts.sum(axis=1), axis=0)
    centroids = shares.groupby(result.segment).mean()
    distances = np.linalg.norm(shares.values[:, None] - centroids.values[None], axis=2)

    assert result.plays.to_dict() == counts.sum(axis=1).to_dict()
    assert list(centroids.index) == list(range(1, 9))
    assert np.allclose(
        result.distance, distances[range(len(result)), result.segment - 1]
    )
    assert (distances.argmin(axis=1) + 1 == result.segment).mean() >= 0.97
    assert (result.distance**2).sum() <= 0.75 * (
        (shares - shares.mean()) ** 2
    ).values.sum()
    stored = pd.read_parquet(tmp_path).pivot(
        index="segment", columns="category", values="share"
    )
    assert np.allclose(stored.fillna(0), centroids)


def test_fewer_profiles_than_segments_yields_one_segment_per_profile(spark):
    events = logs(
        spark, *(make_event(user_id=user, content_id=user % 3) for user in range(12))
    )
    catalogue = table(spark, list(enumerate("abc")), "content_id int, category string")
    result = segments.segment_listeners(events, catalogue).listeners
    assert_rows(
        result.groupBy("segment", "distance").count().drop("segment"), [(0.0, 4)] * 3
    )


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    plays = query_to_pandas(
        medium_dir,
        """SELECT DISTINCT user_id, content_id, log_date > DATE '2024-03-28' AS later
           FROM activity_logs WHERE action = 'play' AND user_id + content_id IS NOT NULL""",
    )
    train = plays[~plays.later]
    holdout = plays[plays.later]
    history = train.groupby("user_id").content_id.agg(set)
    relevant = set(zip(holdout.user_id, holdout.content_id))
    ranked = (
        train.groupby("content_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline = {
        (user, item)
        for user, seen in history.items()
        for item in ranked[~ranked.isin(seen)][:10]
    }

    result = (
        queries.recommend_content(spark, medium_dir).toPandas().sort_values("position")
    )
    assert set(result.user_id) == set(history.index)
    for user, recs in result.groupby("user_id"):
        assert (
            list(recs.position) == list(range(1, 11))
            and recs.score.is_monotonic_decreasing
        )
        assert len(set(recs.content_id) - history[user]) == 10
    assert len(relevant & set(zip(result.user_id, result.content_id))) >= 1.25 * len(
        relevant & baseline
    )


def test_recommends_all_unplayed_items_when_few_remain(spark):
    plays = [(1, item) for item in range(2500)] + [(2, 2500), (2, 2501), (3, 7)]
    events = logs(
        spark, *(make_event(user_id=user, content_id=item) for user, item in plays)
    )
    result = (
        recommendations.recommend(events)
        .toPandas()
        .groupby("user_id")
        .content_id.agg(set)
    )
    assert result[1] == {2500, 2501}
    assert len(result[2]) == len(result[3]) == 10


def test_churn_probabilities_meet_auc_threshold(spark, medium_dir):
    users = query_to_pandas(
        medium_dir,
        """SELECT user_id, max(log_date) FILTER (log_date <= DATE '2024-03-28') AS last_log_date,
                  NOT bool_or(log_date BETWEEN DATE '2024-03-29' AND DATE '2024-04-11') AS away
           FROM activity_logs WHERE user_id IS NOT NULL GROUP BY user_id""",
    ).dropna()
    result = queries.predict_churn(spark, medium_dir).toPandas()
    joined = result.merge(users)
    assert len(result) == len(joined) == len(users)
    assert joined.churn_probability.between(0, 1).all()
    n_pos = joined.away.sum()
    ranks = joined.churn_probability.rank()[joined.away]
    assert (ranks.sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(joined) - n_pos)
    ) >= 0.72


def test_productivity_predictions_beat_majority_class_baseline(spark, medium_dir):
    result = queries.predict_productivity(spark, medium_dir).toPandas()
    assert len(result) == len(
        query_to_pandas(medium_dir, "FROM employee_survey WHERE survey_wave >= 4")
    )
    assert result.predicted.notna().all()
    labelled = result.dropna()
    baseline_accuracy = labelled.actual.value_counts(normalize=True).max()
    assert (labelled.actual == labelled.predicted).mean() >= baseline_accuracy + 0.10


@pytest.mark.parametrize(
    "labels, expected", [([None], None), (["Same", None, "Same"], "Same")]
)
def test_classifier_predicts_constant_with_fewer_than_two_classes(
    spark, labels, expected
):
    train_df = table(spark, [(1, label) for label in labels], "x int, label string")
    predictions = classifier.predict_label(train_df, train_df.limit(1), ["x"], "label")
    assert predictions.first().predicted == expected


def test_upvote_predictions_beat_mean_baseline(spark, medium_dir):
    posts = query_to_pandas(
        medium_dir,
        """SELECT post_id, created_utc < epoch(DATE '2024-02-01') AS earlier,
                  ln(1 + if(score < 0, 0, score)) AS target
           FROM forum_posts
           QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
           ORDER BY post_id""",
    )
    result = (
        queries.predict_upvotes(spark, medium_dir).toPandas().sort_values("post_id")
    )
    assert np.allclose(result.actual, posts[~posts.earlier].target, equal_nan=True)
    assert np.isfinite(result.predicted).all()
    baseline_rmse = (
        (result.actual - posts[posts.earlier].target.mean()) ** 2
    ).mean() ** 0.5
    assert (
        (result.actual - result.predicted) ** 2
    ).mean() ** 0.5 <= 0.95 * baseline_rmse


def test_forecasts_beat_prior_year_mean_baseline(spark, medium_dir):
    actuals = query_to_pandas(
        medium_dir,
        """SELECT geo, keyword, week_date, max(interest) AS interest FROM interest_over_time
           UNPIVOT (interest FOR keyword IN (remote_work, work_from_home, remote_job, hybrid_work))
           GROUP BY ALL ORDER BY week_date""",
    )
    series_keys = ["geo", "keyword"]
    last_year = (
        actuals[actuals.week_date <= dt.date(2024, 1, 14)].groupby(series_keys).tail(52)
    )
    baseline = (
        last_year.groupby(series_keys).interest.mean().rename("flat").reset_index()
    )
    result = queries.forecast_interest(spark, medium_dir).toPandas()
    assert len(result) == 12 * len(baseline) and result.forecast.between(0, 100).all()
    joined = result.merge(actuals).merge(baseline)
    errors = joined[["forecast", "flat"]].sub(joined.interest, axis=0).abs().sum()
    assert errors.forecast <= 0.8 * errors.flat


def test_short_or_stale_series_gets_constant_forecast(spark):
    rows = [("new", dt.date(2024, 1, 14), 40), ("old", dt.date(1900, 1, 7), 500)]
    rows += [
        ("silent", dt.date(2024, 1, 14) - dt.timedelta(weeks=n), 0) for n in range(120)
    ]
    result = forecast_interest(
        table(spark, rows, "geo string, week_date date, k int"), "2024-01-14"
    )
    expected = [("new", 40.0), ("old", 100.0), ("silent", 0.0)] * 12
    assert_rows(result.select("geo", "forecast"), expected)


@pytest.mark.parametrize(
    "model, name, column, hidden",
    [
        ("recommend_content", "activity_logs", "user_id", "log_date > '2024-03-28'"),
        ("predict_churn", "activity_logs", "user_id", "log_date > '2024-03-28'"),
        (
            "predict_productivity",
            "employee_survey",
            "productivity_change",
            "survey_wave > 3",
        ),
        ("predict_upvotes", "forum_posts", "score", "created_utc >= 1706745600"),
        (
            "forecast_interest",
            "interest_over_time",
            "remote_work",
            "week_date > '2024-01-14'",
        ),
    ],
)
def test_held_out_values_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, model, name, column, hidden
):
    query = getattr(queries, model)
    masked_df = read_table(spark, awkward_dir, name).withColumn(
        column, F.when(~F.expr(hidden), F.col(column))
    )
    masked_df.write.parquet(table_path(tmp_path, name))
    expected = collect_sorted_rows(query(spark, awkward_dir).drop("actual"))
    assert expected and all(None not in row for row in expected)
    assert_rows(query(spark, str(tmp_path)).drop("actual"), expected)


def test_topic_model_separates_synthetic_topics(spark):
    rng = np.random.default_rng(5)
    vocabs = [
        [f"{prefix}{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"]
        for prefix in "xy"
    ]
    bodies = [" ".join(rng.choice(vocabs[post % 2], 10)) for post in range(300)] + [
        None
    ]
    fetched_at = dt.datetime(2024, 4, 1)
    rows = [
        (post, "the", body, None, 0.0, 1, None, fetched_at)
        for post, body in enumerate(bodies)
    ]
    result = fit_post_topics(
        table(spark, rows, SUBMISSION), table(spark, [("the",)], "word string"), 2
    )

    prefixes = [
        {word[0] for word in row.leading_words.split()}
        for row in result.themes.collect()
    ]
    assert sorted(map(tuple, prefixes)) == [("x",), ("y",)]
    topic_dists = result.mixes.toPandas().pivot(
        index="post_id", columns="topic", values="share"
    )
    assert np.allclose(topic_dists.sum(axis=1), 1) and list(topic_dists.loc[300]) == [
        0.5,
        0.5,
    ]
    assert list(topic_dists.iloc[:300].idxmax(axis=1)) in ([1, 2] * 150, [2, 1] * 150)


@pytest.mark.parametrize("topics, seed, small_blocks", [(3, 1, False), (10, -7, True)])
def test_lda_topics_and_distributions_match_mllib(
    spark, configure, monkeypatch, topics, seed, small_blocks
):
    if small_blocks:
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
        monkeypatch.setattr(lda, "_BATCH_BYTES", 2000)
        monkeypatch.setattr(lda, "_BLOCK_WEIGHTS", 400)
    rng = np.random.default_rng(3)
    lengths = [0, 5000, *rng.integers(0, 30, 148), *[0] * 50]
    docs = [
        rng.integers(0, 60, length) + 40 * (n % 3) for n, length in enumerate(lengths)
    ]
    rows = [
        (n, Vectors.sparse(150, Counter(doc.tolist()).items()))
        for n, doc in enumerate(docs)
    ]
    # One partition contains only empty posts, and another has no rows.
    rdd = spark.sparkContext.parallelize(rows, 4) + spark.sparkContext.parallelize(
        [], 1
    )
    posts = rdd.toDF(["post_id", "features"])
    lda_params = dict(
        learningOffset=1.0, subsamplingRate=1.0, optimizeDocConcentration=False
    )
    model = LDA(k=topics, maxIter=4, seed=seed, **lda_params).fit(posts)

    topics_matrix = lda.fit(posts, topics, 4, seed)
    assert np.allclose(topics_matrix, model.topicsMatrix().toArray(), rtol=1e-9, atol=0)
    expected = sorted(
        model.transform(posts).select("post_id", "topicDistribution").collect()
    )
    ids, topic_dists = zip(
        *sorted(lda.with_topic_distributions(posts, topics_matrix).collect())
    )
    assert list(ids) == list(range(200))
    assert np.allclose(
        topic_dists, [dist.toArray() for _, dist in expected], rtol=0, atol=1e-9
    )


def test_pickle_round_trip_does_not_slow_down_topic_model(monkeypatch):
    monkeypatch.setattr(
        lda.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    docs = [
        {"post": post, "slots": list(range(200)), "counts": [1.0] * 200}
        for post in range(500)
    ]
    batch = pa.RecordBatch.from_pylist(docs)
    topic_cols = [f"topic_{topic}" for topic in range(10)]
    # One topic explains every word, so inference converges immediately and the timing
    # exposes the cost of accumulating the sufficient statistics.
    model = np.tile([1.0] + [1e-9] * 9, (200, 1)), [np.ones(10)]

    def measure_cpu_seconds(model_state):
        def compute_stats():
            (stats,) = lda._compute_partition_stats(
                SimpleNamespace(value=model_state), topic_cols, iter([batch])
            )
            assert np.allclose(stats["topic_0"], [500] * 200)

        return min(
            timeit.repeat(compute_stats, timer=time.thread_time, repeat=5, number=1)
        )

    unpickled_model = pickle.loads(pickle.dumps(model, pickle.HIGHEST_PROTOCOL))
    assert measure_cpu_seconds(unpickled_model) < 2 * measure_cpu_seconds(model)


def make_submissions(spark, posts):
    """Build a DataFrame of synthetic submissions from (body, score, created_utc) tuples."""
    fetched_at = dt.datetime(2024, 4, 1)
    rows = [
        (post_id, "", body, None, created_utc, score, None, fetched_at)
        for post_id, (body, score, created_utc) in enumerate(posts)
    ]
    return table(spark, rows, SUBMISSION)


def test_topic_model_finds_rare_word_topic_in_large_vocabulary(spark):
    rng = np.random.default_rng(1)
    common = rng.permutation(np.repeat([f"x{n}" for n in range(5200)], 9)).reshape(
        -1, 200
    )
    rare = [[f"y{n}" for n in range(300)]] * 5
    posts = make_submissions(
        spark, [(" ".join(words), 1, 0.0) for words in [*rare, *common]]
    )
    result = fit_post_topics(posts, table(spark, [], "word string"), 2).mixes.where(
        "post_id < 5"
    )
    assert result.where("share > 0.9").groupBy("topic").count().first()["count"] == 5


def test_upvote_model_learns_signal_across_large_vocabulary(spark):
    posts = [(f"w{word}", 100 * (word % 2), 0.0) for word in range(1200)]
    submissions = make_submissions(
        spark, posts * 20 + [(body, score, 2e9) for body, score, _ in posts]
    )
    result = upvotes.predict_upvotes(submissions, "2024-02-01").toPandas()
    assert len(result) == 1200 and (result.actual - result.predicted).abs().max() < 1


def test_classifier_learns_rare_labels_and_feature_values(spark):
    pairs = [(f"v{value}", f"label {value % 20}") for value in range(60)]
    train_df = table(spark, pairs * 30 + pairs[:1] * 4000, "x string, label string")
    result = classifier.predict_label(train_df, train_df.distinct(), ["x"], "label")
    assert_rows(result, [(value, label, label) for value, label in pairs])


def test_related_items_match_sequence_neighbours_in_long_histories(spark):
    items = np.random.default_rng(2).permutation(5000).tolist()
    rows = [
        (user, item, position) for user in (1, 2) for position, item in enumerate(items)
    ]
    history = table(spark, rows, "user_id int, content_id int, discovered int")
    popularity = history.groupBy("content_id").agg(F.count("*").alias("listeners"))
    neighbour_pairs = [
        pair for distance in (1, 2, 3) for pair in zip(items, items[distance:])
    ]
    result = recommendations.find_related_items(history, popularity, reach=3)
    assert_rows(
        result.drop("score"), neighbour_pairs + [pair[::-1] for pair in neighbour_pairs]
    )


def test_segmentation_separates_profiles_with_high_cardinality_categories(spark):
    plays = [(0, item) for item in range(1, 512)] * 21
    plays += [(user, 0) for user in range(1, 41)] + [
        (user, 512) for user in range(41, 61)
    ]
    events = logs(
        spark, *(make_event(user_id=user, content_id=item) for user, item in plays)
    )
    catalogue = spark.range(513).selectExpr(
        "id AS content_id", "string(id) AS category"
    )
    result = segments.segment_listeners(events, catalogue).listeners
    assert_rows(result.groupBy("segment").count().drop("segment"), [(1,), (40,), (20,)])
