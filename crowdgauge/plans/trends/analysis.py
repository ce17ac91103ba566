"""Spike detection, year-over-year change and correlation of search interest.

Series are first aggregated to one value per week, so the number of calendar weeks bounds the size
of every window partition.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.functions.columns import named
from crowdgauge.functions.dates import (
    month_label,
    month_start,
    sunday_week_start,
    utc_time,
)
from crowdgauge.operators.reshape import unpivot_columns
from crowdgauge.plans.forum.posts import get_latest_fetches
from crowdgauge.plans.trends.exports import (
    WORLD,
    unpivot_keywords,
    clean_series,
    get_keywords,
)

SERIES_KEY = ("geo", "keyword")


def weekly_interest(series: DataFrame) -> DataFrame:
    """Return (geo, week_date, keyword, interest) with the maximum value for each week."""
    max_exprs = (
        F.max(named(keyword)).alias(keyword) for keyword in get_keywords(series)
    )
    weekly_max = series.groupBy("geo", "week_date").agg(*max_exprs)
    return unpivot_keywords(weekly_max).filter(F.isnotnull("interest"))


def find_series_gaps(series: DataFrame) -> DataFrame:
    """Find gaps of one or more missing weeks between consecutive observations in each series."""
    previous_week = F.lag("week_date").over(
        Window.partitionBy(*SERIES_KEY).orderBy("week_date")
    )
    missing_weeks = F.floor((F.datediff("week_after", "week_before") - 1) / 7).cast(
        "int"
    )
    return (
        weekly_interest(series)
        .select(
            *SERIES_KEY,
            previous_week.alias("week_before"),
            F.col("week_date").alias("week_after"),
        )
        .withColumn("missing_weeks", missing_weeks)
        .filter(F.col("missing_weeks") > 0)
    )


def interest_spikes(
    series: DataFrame, factor: float = 1.5, lookback_days: int = 84, min_weeks: int = 8
) -> DataFrame:
    """Find weeks where interest is at least `factor` times the median of the lookback window."""
    lookback_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(F.unix_date("week_date"))
        .rangeBetween(-lookback_days, -1)
    )
    week_count = F.size("earlier")
    baseline = F.col("baseline")
    median_low, median_high = (
        F.get("earlier", F.floor(n / 2).cast("int"))
        for n in (week_count - 1, week_count)
    )
    return (
        weekly_interest(series)
        .withColumn("earlier", F.collect_list("interest").over(lookback_window))
        # Pre-filter against the minimum, which avoids computing the median for most weeks.
        .filter(F.col("interest") >= factor * F.array_min("earlier"))
        .withColumn("earlier", F.sort_array("earlier"))
        .select(
            *SERIES_KEY,
            "week_date",
            "interest",
            (median_low / 2 + median_high / 2).alias("baseline"),
            week_count.alias("baseline_weeks"),
        )
        .filter((F.col("baseline_weeks") >= min_weeks) & (baseline > 0))
        .filter(F.col("interest") >= factor * baseline)
        .withColumn("ratio", F.col("interest") / baseline)
    )


def year_over_year(series: DataFrame) -> DataFrame:
    """Compare each month's mean interest with that of the same month a year earlier."""
    month_index = F.year("month") * 12 + F.month("month")
    prior_year_window = (
        Window.partitionBy(*SERIES_KEY).orderBy(month_index).rangeBetween(-12, -12)
    )
    return (
        weekly_interest(series)
        .groupBy(*SERIES_KEY, month_start("week_date").alias("month"))
        .agg(F.count("*").alias("weeks"), F.avg("interest").alias("mean_interest"))
        .withColumn(
            "prior_mean_interest", F.max("mean_interest").over(prior_year_window)
        )
        .withColumn("ratio", F.try_divide("mean_interest", "prior_mean_interest"))
        .withColumn("month", month_label("month"))
    )


def keyword_correlation(series: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each keyword pair per market, using rows without nulls."""

    def build_pair_stats(keyword_a: str, keyword_b: str) -> Column:
        a, b = named(keyword_a), named(keyword_b)
        # On a constant column, `corr` fails in ANSI mode or uses a stddev that is only float error.
        both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        r = F.when(
            both_vary,
            F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)),
        )
        return F.struct(
            F.lit(keyword_a).alias("keyword_a"),
            F.lit(keyword_b).alias("keyword_b"),
            F.count("*").alias("row_count"),
            F.when(F.abs(r) > 1, F.signum(r)).otherwise(r).alias("correlation"),
        )

    pair_stats = (
        build_pair_stats(a, b) for a, b in combinations(sorted(get_keywords(series)), 2)
    )
    market_stats = (
        clean_series(series).groupBy("geo").agg(F.array(*pair_stats).alias("measures"))
    )
    return market_stats.select("geo", F.inline("measures"))


def mentions_vs_interest(
    submissions: DataFrame, series: DataFrame, geo: str = WORLD
) -> DataFrame:
    """Join weekly counts of forum posts mentioning each keyword to one market's search interest."""
    keywords = get_keywords(series)
    # Match keywords before deduplicating fetches, so flags are shuffled instead of the post text.
    text = F.concat_ws("\n", F.lower("title"), F.lower("selftext"))
    mention_flags = submissions.select(
        "post_id",
        "fetched_at",
        sunday_week_start(utc_time("created_utc")).alias("week_date"),
        *(
            text.contains(name.replace("_", " ").lower()).alias(name)
            for name in keywords
        ),
    )
    count_exprs = (F.count_if(named(name)).alias(name) for name in keywords)
    weekly_counts = (
        get_latest_fetches(mention_flags)
        .groupBy("week_date")
        .agg(F.count("*").alias("posts"), *count_exprs)
    )
    mentions = unpivot_columns(
        weekly_counts,
        keywords,
        "bigint",
        ["week_date", "posts"],
        ("keyword", "mentioning_posts"),
    )
    interest = weekly_interest(series.filter(F.col("geo") == geo))
    return mentions.join(interest, ["week_date", "keyword"], "left").select(
        "week_date", "keyword", "posts", "mentioning_posts", "interest"
    )
