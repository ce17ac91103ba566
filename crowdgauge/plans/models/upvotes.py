"""Predict a post's upvotes from its text and community."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.functions import text
from crowdgauge.functions.dates import Day, day_literal, utc_time
from crowdgauge.operators.joins import lookup_join
from crowdgauge.plans.forum.posts import community_name, get_latest_fetches
from crowdgauge.plans.models.features import index_features, assemble_sparse_vectors
from crowdgauge.sources.scratch import materialize

# Ridge penalty in units of training posts, so regularization weakens as the training set grows.
_PRIOR_POSTS = 5


def predict_upvotes(submissions: DataFrame, split_day: Day) -> DataFrame:
    """Return (post_id, actual, predicted) for posts created on or after `split_day`.

    Both values are ln(1 + score), with negative scores clipped to 0. The model is a ridge
    regression trained only on earlier posts, with one feature per word and community seen in them.
    """
    score = F.col("score")
    posts = materialize(
        get_latest_fetches(submissions).select(
            "post_id",
            (F.to_date(utc_time("created_utc")) < day_literal(split_day)).alias(
                "is_earlier"
            ),
            F.log1p(F.when(score < 0, 0).otherwise(score)).alias("actual"),
            text.words(F.lower(F.concat_ws(" ", "title", "selftext"))).alias("words"),
            community_name().alias("community"),
        )
    ).withColumn("is_example", F.col("is_earlier") & F.isnotnull("actual"))
    agg_exprs = F.count("*"), F.avg("actual"), F.max("actual") - F.min("actual")
    train_count, label_mean, label_range = (
        posts.filter("is_example").agg(*agg_exprs).first()
    )
    is_test = ~F.col("is_earlier")
    if not label_range:
        constant_prediction = F.lit(label_mean or 0.0).alias("predicted")
        return posts.filter(is_test).select("post_id", "actual", constant_prediction)

    tokens = materialize(_tokens(posts))
    join_keys = ["kind", "token"]
    feature_index = index_features(
        tokens.filter("is_example").select(join_keys).distinct()
    )
    entries = lookup_join(tokens, feature_index, join_keys)
    vectors = assemble_sparse_vectors(
        posts.drop("words"), entries, ["post_id"], feature_index.count()
    )
    model = LinearRegression(
        labelCol="actual",
        predictionCol="predicted",
        regParam=_PRIOR_POSTS / train_count,
        standardization=False,
        solver="l-bfgs",
        maxIter=60,
    ).fit(vectors.filter("is_example"))
    return model.transform(vectors.filter(is_test)).select(
        "post_id", "actual", "predicted"
    )


def _tokens(posts: DataFrame) -> DataFrame:
    """Return each post's community and word tokens with their feature `value`.

    Word values are log-scaled, L2-normalized term frequencies, so that they reflect a post's
    content rather than its length.
    """
    post_cols = ["post_id", "is_example"]
    log_tf = F.log1p("count")
    l2_norm = F.sqrt(F.sum(log_tf * log_tf).over(Window.partitionBy("post_id")))
    word_features = (
        posts.select(*post_cols, F.explode("words").alias("token"))
        .groupBy(*post_cols, "token")
        .count()
        .select(
            *post_cols,
            F.lit("word").alias("kind"),
            "token",
            (log_tf / l2_norm).alias("value")
        )
    )
    posts_with_community = posts.filter(F.isnotnull("community"))
    return word_features.union(
        posts_with_community.select(
            *post_cols, F.lit("community"), "community", F.lit(1.0)
        )
    )
