"""Multiclass classification of a string label from feature columns of any type."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.functions.columns import named, numeric_columns
from crowdgauge.operators.joins import lookup_join
from crowdgauge.operators.quantiles import exact_quantiles
from crowdgauge.operators.reshape import unpivot_columns
from crowdgauge.plans.models.features import index_features, assemble_sparse_vectors
from crowdgauge.session import run_concurrently
from crowdgauge.sources.scratch import materialize

_CLIP_QUANTILES = {"low": 0.02, "median": 0.5, "high": 0.98}
# The clipping range of a normally distributed column spans about this many standard deviations.
_SCALED_SPAN = 4
# L2 penalty, expressed in training rows: values seen far less often than this get little weight.
_PRIOR_ROWS = 5


def predict_label(
    labelled: DataFrame,
    unlabelled: DataFrame,
    feature_columns: Sequence[str],
    label: str,
) -> DataFrame:
    """Train on the rows of `labelled` with a non-null `label`, and add `predicted` to `unlabelled`.

    The model is a multinomial logistic regression over all labels. Numeric features are scaled
    and all others are one-hot encoded.
    """
    labelled = labelled.filter(named(label).isNotNull())
    labels = index_features(
        labelled.select(named(label).cast("string").alias("_label")).distinct()
    )
    if labels.count() < 2:
        return unlabelled.withColumn("predicted", labels.agg(F.min("_label")).scalar())

    columns = [named(name) for name in feature_columns]
    examples = labelled.select(*columns, named(label).cast("string").alias("_label"))
    combined = materialize(
        examples.unionByName(
            unlabelled.select(*columns, F.struct("*").alias("_asked")), True
        ).withColumn("_row", F.monotonically_increasing_id())
    )
    numeric = [name for name in numeric_columns(labelled) if name in feature_columns]
    numeric_entries, (one_hot_entries, category_count) = run_concurrently(
        labelled.sparkSession,
        lambda: _clip_and_impute(combined, numeric),
        lambda: _one_hot_encode(
            combined, [name for name in feature_columns if name not in numeric]
        ),
    )
    entries = numeric_entries.unionByName(
        one_hot_entries.withColumn("slot", F.col("slot") + len(numeric))
    )
    indexed = lookup_join(
        combined.select("_row", "_label", "_asked"), labels, ["_label"], "left"
    )
    vectors = assemble_sparse_vectors(
        indexed, entries, ["_row"], len(numeric) + category_count
    )

    training = vectors.filter(F.isnotnull("slot"))
    model = LogisticRegression(
        labelCol="slot",
        regParam=_PRIOR_ROWS / training.count(),
        standardization=False,
        maxIter=30,
        tol=1e-4,
    ).fit(training)
    scored = model.transform(vectors.filter(F.isnull("slot")))
    predictions = scored.select("_asked", F.col("prediction").cast("int").alias("slot"))
    predicted_label = F.col("_label").alias("predicted")
    return lookup_join(predictions, labels, ["slot"]).select(
        "_asked.*", predicted_label
    )


def _clip_and_impute(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Clip outliers to the training quantiles, then centre and scale; nulls get the median."""
    values = unpivot_columns(df, columns, "double", ["_row", "_label"]).dropna(
        subset="value"
    )
    training_values = values.filter(F.isnotnull("_label"))
    quantiles = exact_quantiles(
        training_values, ["column_name"], "value", _CLIP_QUANTILES
    )
    low, median, high = map(F.col, _CLIP_QUANTILES)
    clipped = F.least(F.greatest("value", low), high)
    names = F.lit(list(columns)).cast("array<string>")
    # The quantiles have only one row per column, so they are safe to broadcast.
    return values.join(F.broadcast(quantiles.filter(low < high)), "column_name").select(
        "_row",
        (F.array_position(names, F.col("column_name")) - 1).alias("slot"),
        (_SCALED_SPAN * (clipped - median) / (high - low)).alias("value"),
    )


def _one_hot_encode(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, int]:
    """One-hot encode values seen in training; return the sparse entries and the category count."""
    values = unpivot_columns(df, columns, "string", ["_row", "_label"]).dropna(
        subset="value"
    )
    keys = ["column_name", "value"]
    categories = index_features(
        values.filter(F.isnotnull("_label")).select(keys).distinct()
    )
    entries = lookup_join(values, categories, keys).select(
        "_row", "slot", F.lit(1.0).alias("value")
    )
    return entries, categories.count()
