"""Schema definitions for the input and output tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*base: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


# Column names of the search terms tracked in the exports. The first is the primary keyword.
KEYWORDS = ("remote_work", "work_from_home", "remote_job", "hybrid_work")

EVENT = _struct(
    user_id=LongType(),
    content_id=LongType(),
    action=StringType(),
    event_timestamp=TimestampNTZType(),
    device=StringType(),
    region=StringType(),
    session_id=StringType(),
)
ACTIVITY_LOG = _struct(*EVENT, log_date=DateType())
FACT = _struct(
    user_id=LongType(),
    content_id=LongType(),
    event_timestamp=TimestampNTZType(),
    action_id=IntegerType(),
    device_id=IntegerType(),
    region_id=IntegerType(),
    session_id=StringType(),
    log_date=DateType(),
)
CATALOGUE = _struct(
    content_id=LongType(),
    title=StringType(),
    category=StringType(),
    length=IntegerType(),
    artist=StringType(),
)
FILE_LINE = _struct(file_name=StringType(), line_no=LongType(), line=StringType())
CATALOGUE_LINE = _struct(StructField("delivery", IntegerType()), *FILE_LINE)
LOG_LINE = _struct(StructField("folder", StringType()), *CATALOGUE_LINE)
SUBMISSION = _struct(
    post_id=LongType(),
    title=StringType(),
    selftext=StringType(),
    author=StringType(),
    created_utc=DoubleType(),
    score=LongType(),
    community=_struct(display_name=StringType()),
    fetched_at=TimestampNTZType(),
)
_KEYWORD_COLUMN_TYPES = dict.fromkeys(KEYWORDS, IntegerType())

TABLES = {
    "activity_logs": ACTIVITY_LOG,
    "log_lines": LOG_LINE,
    "content_metadata": CATALOGUE,
    "content_snapshots": _struct(*CATALOGUE, snapshot_date=DateType()),
    "content_lines": CATALOGUE_LINE,
    "interest_over_time": _struct(
        geo=StringType(),
        week_date=DateType(),
        **_KEYWORD_COLUMN_TYPES,
        is_partial=BooleanType()
    ),
    "interest_by_region": _struct(
        geo=StringType(), geo_name=StringType(), **_KEYWORD_COLUMN_TYPES
    ),
    "forum_posts": SUBMISSION,
    "stop_words": _struct(word=StringType()),
    "survey_lines": FILE_LINE,
}
