"""Run the profiling jobs on a data directory. Any output is written to scratch space."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.functions.columns import numeric_columns, text_columns
from crowdgauge.operators import sketches, statistics
from crowdgauge.operators.cleaning import nullify_missing
from crowdgauge.plans.events import DIMENSIONS
from crowdgauge.plans.profiling import drift, profile, untyped_csv
from crowdgauge.sources.scratch import scratch_path
from crowdgauge.sources.tables import read_table

# Employee survey columns: the ID, the outcome, and the numeric columns that get a histogram.
RESPONDENT_ID_COLUMN = "employee_id"
OUTCOME_COLUMN = "productivity_change"
BINNED_COLUMNS = (
    "age",
    "years_of_experience",
    "hours_worked_per_week",
    "number_of_virtual_meetings",
)
CHARTED_COLUMNS = (*BINNED_COLUMNS, OUTCOME_COLUMN)


def profile_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "employee_survey",
    id_column: str = RESPONDENT_ID_COLUMN,
    charted_cols: Sequence[str] = CHARTED_COLUMNS,
) -> DataFrame:
    """Profile a table: shape, statistics, cardinalities, histograms, counts and shares."""
    df = read_table(spark, data_dir, table, declared=False)
    return profile.profile_table(df, id_column, charted_cols).stacked()


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write incoming survey CSVs as a table with an inferred schema, and describe its columns."""
    lines = read_table(spark, data_dir, "survey_lines", spread=True)
    untyped_df = untyped_csv.parse_csv_lines(lines, row_index=True)
    return untyped_csv.write_typed_table(
        untyped_df, scratch_path(spark, "typed_answers")
    )


def survey_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between each categorical survey column and productivity change."""
    responses = nullify_missing(read_table(spark, data_dir, "employee_survey"))
    categorical_cols = [
        name for name in text_columns(responses) if name != OUTCOME_COLUMN
    ]
    return statistics.compute_associations(responses, categorical_cols, OUTCOME_COLUMN)


def survey_wave_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each survey column's distribution drift between consecutive waves."""
    responses = nullify_missing(read_table(spark, data_dir, "employee_survey"))
    drift_df = drift.compute_drift(
        responses,
        "survey_wave",
        responses.drop(RESPONDENT_ID_COLUMN, "survey_wave").columns,
    )
    return drift_df.withColumnsRenamed(
        {"period": "survey_wave", "previous": "previous_wave"}
    )


def describe_numeric(
    spark: SparkSession, data_dir: str, table: str = "lineitem"
) -> DataFrame:
    """Compute exact summary statistics, including quartiles, for every numeric column."""
    return statistics.describe_numeric(
        read_table(spark, data_dir, table, declared=False)
    )


def numeric_histograms(
    spark: SparkSession, data_dir: str, table: str = "lineitem"
) -> DataFrame:
    """Compute a six-bin histogram, with its edges, for every numeric column."""
    df = read_table(spark, data_dir, table, declared=False)
    return statistics.histograms(df, numeric_columns(df))


def approx_profile(
    spark: SparkSession, data_dir: str, table: str = "lineitem"
) -> DataFrame:
    """Profile every column in one scan, with approximate cardinalities and quartiles."""
    df = read_table(spark, data_dir, table, declared=False, spread=True)
    return sketches.approx_profile(df)


def describe_text_columns(
    spark: SparkSession, data_dir: str, table: str = "activity_logs"
) -> DataFrame:
    """Return the exact cardinality and the most frequent value of every text column."""
    return statistics.describe_text(read_table(spark, data_dir, table, declared=False))


def daily_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily distribution of actions, devices and regions for drift monitoring."""
    return profile.daily_value_shares(
        read_table(spark, data_dir, "activity_logs"), DIMENSIONS
    )
