"""Session analytics. Events of a hot session or account are never sorted in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.functions.dates import (
    SECONDS_PER_DAY,
    epoch_seconds,
    seconds_between,
    utc_time,
)
from crowdgauge.operators.joins import lookup_join
from crowdgauge.operators.sequences import with_next, with_next_time
from crowdgauge.operators.skew import route_hot_keys
from crowdgauge.plans.events import filter_not_null, is_play
from crowdgauge.plans.warehouse.reports import session_spans
from crowdgauge.sources.scratch import materialize

_PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def gap_sessions(logs: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity gaps longer than `gap_seconds`.

    Time is bucketed into slots of that length. A session boundary cannot fall inside a slot, so
    events are pre-aggregated by slot and session ID. A hot account can still have any number of
    session IDs, so only its slots are sorted, and their session numbers are joined back.
    """
    slot = F.floor(epoch_seconds(F.col("started_at")) / gap_seconds).alias("slot")
    aggs = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"),
    )

    def aggregate_sessions(numbered_slots: DataFrame) -> DataFrame:
        session_id_count = F.count_distinct("session_id").alias("session_labels")
        return numbered_slots.groupBy("user_id", "session_no").agg(
            *aggs, session_id_count
        )

    def sessionize_regular_keys(events: DataFrame) -> DataFrame:
        pre_aggregated = events.groupBy("user_id", slot, "session_id").agg(*aggs)
        return aggregate_sessions(_assign_session_numbers(pre_aggregated, gap_seconds))

    def sessionize_hot_keys(events: DataFrame) -> DataFrame:
        pre_aggregated = events.groupBy("user_id", slot, "session_id").agg(*aggs)
        slots = _assign_session_numbers(
            events.groupBy("user_id", slot).agg(*aggs), gap_seconds
        )
        session_numbers = slots.select("user_id", "slot", "session_no")
        return aggregate_sessions(
            pre_aggregated.join(session_numbers, ["user_id", "slot"])
        )

    events = filter_not_null(logs, "user_id", "event_timestamp").select(
        "user_id",
        "session_id",
        F.col("event_timestamp").alias("started_at"),
        F.col("event_timestamp").alias("ended_at"),
        F.lit(1).alias("events"),
    )
    return route_hot_keys(
        events, "user_id", sessionize_regular_keys, sessionize_hot_keys
    )


def _assign_session_numbers(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Assign session numbers per user; intervals at most `gap_seconds` apart share a session."""
    window = Window.partitionBy("user_id").orderBy("started_at")
    prev_end = F.max("ended_at").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_same_session = F.col("started_at") - prev_end <= F.lit(gap_seconds).cast(
        "interval second"
    )
    flagged = intervals.withColumn("begins", F.when(is_same_session, 0).otherwise(1))
    return flagged.withColumn("session_no", F.sum("begins").over(window).cast("int"))


def action_transitions(logs: DataFrame) -> DataFrame:
    """Compute the count, share and mean time gap of each action transition within sessions.

    A null `to_action` marks the end of a session. On timestamp ties a play sorts last, because it
    is the result of the other action.
    """
    columns = ("session_id", "event_timestamp", "action")
    events_with_next = with_next(
        filter_not_null(logs, *columns).select(*columns),
        key="session_id",
        time="event_timestamp",
        columns=["action", "event_timestamp"],
        ties=[is_play(), "action"],
    )
    gap = seconds_between(F.col("event_timestamp"), F.col("next.event_timestamp"))
    next_action_totals = events_with_next.groupBy(
        F.col("action").alias("from_action"), F.col("next.action").alias("to_action")
    ).agg(
        F.count("*").alias("transitions"),
        F.sum(gap).alias("seconds"),
        F.sum(F.col("copies") - 1).alias("repeats"),
    )
    # Every copy of a duplicated event except the last is a self-transition with a zero gap.
    self_transition = F.struct(
        F.col("from_action").alias("to_action"),
        F.col("repeats").alias("transitions"),
        F.lit(0).alias("seconds"),
    )
    transitions = F.array(
        F.struct("to_action", "transitions", "seconds"), self_transition
    )
    pair_totals = materialize(
        next_action_totals.select("from_action", F.inline(transitions))
        .filter(F.col("transitions") > 0)
        .groupBy("from_action", "to_action")
        .agg(
            F.sum("transitions").alias("transitions"), F.sum("seconds").alias("seconds")
        )
    )
    action_totals = pair_totals.groupBy("from_action").agg(
        F.sum("transitions").alias("total")
    )
    return pair_totals.join(action_totals, "from_action").select(
        "from_action",
        "to_action",
        "transitions",
        (F.col("transitions") / F.col("total")).alias("share"),
        (F.col("seconds") / F.col("transitions")).alias("mean_gap_seconds"),
    )


def listening_time(logs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Estimate listening time and completion rate per item.

    A play lasts until the next strictly later event in its session, capped at the item's length.
    """
    playable = catalogue.filter(F.col("length") > 0)
    lengths = playable.groupBy("content_id").agg(F.max("length").alias("length"))
    events = filter_not_null(logs, "session_id", "event_timestamp").select(
        "session_id",
        utc_time(epoch_seconds(F.col("event_timestamp"))).alias("second"),
        F.when(is_play(), F.col("content_id")).alias("content_id"),
    )
    plays = filter_not_null(
        with_next_time(events, "session_id", "second"), "content_id"
    )
    duration = F.least((F.col("next_time") - F.col("second")).cast("bigint"), "length")
    return (
        lookup_join(plays, lengths, ["content_id"], probe=events)
        .groupBy("content_id", "length")
        .agg(
            F.sum("copies").alias("plays"),
            F.sum(F.col("copies") * duration).alias("listened_seconds"),
        )
        .withColumn(
            "completion",
            F.col("listened_seconds")
            / (F.col("plays") * F.col("length").cast("double")),
        )
    )


def session_percentiles(logs: DataFrame) -> DataFrame:
    """Compute weekly p50, p90 and p99 session lengths, without interpolation.

    Session lengths are whole seconds within one week, so each weekly histogram is bounded in size.
    It replaces a quantile sketch and has no approximation error.
    """
    window = Window.partitionBy("week_start")
    length = F.col("session_length_seconds")
    percentiles = (
        F.min(F.when(F.col("share") >= q, length)).alias(name)
        for name, q in _PERCENTILES.items()
    )
    return (
        session_spans(filter_not_null(logs, "session_id", "event_timestamp"))
        .groupBy("week_start", length)
        .agg(F.count("*").alias("spans"))
        .withColumn(
            "share",
            F.sum("spans").over(window.orderBy(length)) / F.sum("spans").over(window),
        )
        .groupBy("week_start")
        .agg(F.sum("spans").alias("sessions"), *percentiles)
    )


def concurrent_sessions(logs: DataFrame) -> DataFrame:
    """Compute peak and mean concurrent sessions per date and region.

    Within a date and region, a session is open from the second of its first event to that of its
    last, inclusive. Opens and closes are pre-aggregated per second, so the sweep line processes at
    most one row per second regardless of the number of sessions.
    """
    group_cols = ["event_date", "region"]
    first_second, last_second = (
        epoch_seconds(agg("event_timestamp")) for agg in (F.min, F.max)
    )
    changes = (
        filter_not_null(logs, "session_id", "region", "event_timestamp")
        .groupBy(
            F.to_date("event_timestamp").alias("event_date"), "region", "session_id"
        )
        .agg(first_second.alias("opens"), (last_second + 1).alias("closes"))
        .unpivot(group_cols, ["opens", "closes"], "change", "second")
        .groupBy(*group_cols, "second")
        .agg(
            *(
                F.count_if(F.col("change") == name).alias(name)
                for name in ("opens", "closes")
            )
        )
    )
    window = Window.partitionBy(group_cols).orderBy("second")
    concurrency = F.col("level")
    duration = F.col("lasts")
    return (
        changes.withColumn(
            "level", F.sum(F.col("opens") - F.col("closes")).over(window)
        )
        .withColumn("lasts", F.lead("second").over(window) - F.col("second"))
        .filter(concurrency > 0)
        .groupBy(group_cols)
        .agg(
            F.sum("opens").alias("sessions"),
            F.max(concurrency).alias("peak_sessions"),
            utc_time(F.min_by("second", F.struct(-concurrency, "second"))).alias(
                "peak_at"
            ),
            F.sum(duration).alias("busy_seconds"),
            (F.sum(concurrency * duration) / SECONDS_PER_DAY).alias("mean_sessions"),
        )
    )
