"""Forecast weekly search interest as a recent level multiplied by a yearly seasonal factor."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.functions.dates import Day, day_literal
from crowdgauge.plans.trends.analysis import SERIES_KEY, weekly_interest

_WEEKS_PER_YEAR = 52
_DAYS_PER_YEAR = 365.25
_MIN_WEEKS_FOR_TREND = 39
_SMOOTHING_WEEKS = 2
# Exponential decay for the level estimate: each week's weight relative to the following week.
_LEVEL_DECAY = 0.8
_INTEREST_BOUNDS = (0.0, 100.0)


def forecast_interest(
    series: DataFrame, last_week: Day, horizon: int = 12
) -> DataFrame:
    """Return (geo, keyword, week_date, forecast) for `horizon` weeks after `last_week`.

    Uses classical multiplicative decomposition, fitted only on weeks up to `last_week`. A series
    that is too short to estimate yearly seasonality gets a flat forecast at its level.
    """
    origin = day_literal(last_week)
    weekly_df = (
        weekly_interest(series.filter(F.col("week_date") <= origin))
        .withColumn("day", F.datediff("week_date", origin))
        .withColumn("phase", _seasonal_phase(F.col("day")))
        .repartition(*SERIES_KEY)
    )
    seasonal_factors = _seasonal_factors(weekly_df)
    join_keys = [*SERIES_KEY, "phase"]
    factor = F.coalesce("factor", F.lit(1.0))

    weeks_ago = (F.max("day").over(Window.partitionBy(*SERIES_KEY)) - F.col("day")) / 7
    level = F.sum(F.col("weight") * F.col("interest")) / F.sum(F.col("weight") * factor)
    levels = (
        weekly_df.withColumn("weight", F.pow(F.lit(_LEVEL_DECAY), weeks_ago))
        .join(seasonal_factors, join_keys, "left")
        .groupBy(*SERIES_KEY)
        .agg(level.alias("level"))
    )
    lower_bound, upper_bound = map(F.lit, _INTEREST_BOUNDS)
    return (
        levels.withColumn(
            "day", F.explode(F.sequence(F.lit(7), F.lit(7 * horizon), F.lit(7)))
        )
        .withColumn("phase", _seasonal_phase(F.col("day")))
        .join(seasonal_factors, join_keys, "left")
        .select(
            *SERIES_KEY,
            F.date_add(origin, F.col("day")).alias("week_date"),
            F.least(
                F.greatest(F.col("level") * factor, lower_bound), upper_bound
            ).alias("forecast"),
        )
    )


def _seasonal_phase(day: Column) -> Column:
    """Return the week of the year, counted from the week of day 0."""
    return F.pmod(
        F.floor(day * _WEEKS_PER_YEAR / _DAYS_PER_YEAR + 0.5), F.lit(_WEEKS_PER_YEAR)
    )


def _centered_yearly_total(agg_expr: Column) -> Column:
    """Compute a sum or count over a centered one-year window, as a difference of running totals."""
    half_year = int(_DAYS_PER_YEAR / 2)
    window = Window.partitionBy(*SERIES_KEY).orderBy("day")
    end_total, start_total = (
        agg_expr.over(window.rangeBetween(Window.unboundedPreceding, offset_days - 1))
        for offset_days in (half_year, -half_year)
    )
    return end_total - F.zeroifnull(start_total)


def _seasonal_factors(weekly_df: DataFrame) -> DataFrame:
    """Return each phase's `factor`: the interest-to-trend ratio, smoothed over adjacent phases."""
    rolling_count = _centered_yearly_total(F.count("*"))
    rolling_mean = _centered_yearly_total(F.sum("interest")) / rolling_count
    trend = F.when(rolling_count >= _MIN_WEEKS_FOR_TREND, rolling_mean)
    weight = _SMOOTHING_WEEKS + 1 - F.abs("shift")
    # Add one pseudo-observation with a ratio of 1 so that the factor is never 0.
    factor = (F.sum(weight * F.col("ratio")) + 1) / (F.sum(weight) + 1)
    return (
        weekly_df.withColumn("ratio", F.abs(F.try_divide(F.col("interest"), trend)))
        .filter(F.isnotnull("ratio"))
        .withColumn(
            "shift",
            F.explode(F.lit(list(range(-_SMOOTHING_WEEKS, _SMOOTHING_WEEKS + 1)))),
        )
        .withColumn(
            "phase", F.pmod(F.col("phase") + F.col("shift"), F.lit(_WEEKS_PER_YEAR))
        )
        .groupBy(*SERIES_KEY, "phase")
        .agg(factor.alias("factor"))
    )
