"""Individual profiling steps, each run on the full employee survey table."""

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.functions.columns import named, numeric_columns, text_columns
from crowdgauge.operators import statistics
from crowdgauge.operators.cleaning import drop_columns, nullify_missing
from crowdgauge.plans.profiling.queries import (
    BINNED_COLUMNS,
    CHARTED_COLUMNS,
    RESPONDENT_ID_COLUMN,
)
from crowdgauge.sources.scratch import materialize
from crowdgauge.sources.tables import read_table


def select_columns_by_kind(
    spark: SparkSession, data_dir: str, kind: str = "text"
) -> DataFrame:
    """Select all columns of the given `kind`: 'text' or 'numeric'."""
    survey = _read_survey(spark, data_dir)
    column_names = {"text": text_columns, "numeric": numeric_columns}[kind](survey)
    return survey.select(*map(named, column_names))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts, excluding the respondent ID column."""
    return statistics.table_shape(_read_survey(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values per text column, with `position` ranked by descending count, then by value."""
    survey = _read_survey(spark, data_dir)
    return statistics.rank_values(statistics.value_counts(survey, text_columns(survey)))


def categorical_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct values in each text column."""
    text_stats = statistics.describe_text(_read_survey(spark, data_dir))
    return text_stats.select("column_name", "distinct_count")


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value frequencies as percentages for the columns without a bar chart."""
    survey = _read_survey(spark, data_dir)
    column_names = [name for name in survey.columns if name not in CHARTED_COLUMNS]
    return statistics.value_shares(
        materialize(statistics.value_counts(survey, column_names))
    )


def histogram(spark: SparkSession, data_dir: str, bins: int = 6) -> DataFrame:
    """Compute histograms of age, experience, working hours and meetings."""
    return statistics.histograms(_read_survey(spark, data_dir), BINNED_COLUMNS, bins)


def _read_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return nullify_missing(
        drop_columns(
            read_table(spark, data_dir, "employee_survey"), RESPONDENT_ID_COLUMN
        )
    )
