"""Check that every query with reference SQL returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from crowdgauge.operators.skew import PROBE_SHARE_SETTING
from crowdgauge.registry import load_reference_sql, discover_queries
from crowdgauge.sources.drops import MissingDelivery
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
WITH_SQL = [name for name, query in QUERIES.items() if load_reference_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]
END_TO_END_JOBS = [
    name for name in WITH_SQL if QUERIES[name].__module__.endswith(".queries")
]
JOBS_REQUIRING_DELIVERY = ["ingest_day", "ingest_content_snapshot"]
WITH_LOOKUPS = [
    "star_join",
    "build_fact",
    "listening_time",
    "land_trend_exports",
    "user_summary",
]
CASES = [
    *((name, "awkward_dir") for name in WITH_SQL),
    *((name, "small_dir") for name in END_TO_END_JOBS),
    *(
        (name, "empty_dir")
        for name in END_TO_END_JOBS
        if name not in JOBS_REQUIRING_DELIVERY
    ),
]


def check(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), load_reference_sql(QUERIES[name]), data_dir
    )


class TestEveryQuery:
    @pytest.fixture(scope="class")
    @staticmethod
    def comparisons(spark, request):
        """Run the selected cases concurrently, since one small query leaves most cores idle."""
        pool = ThreadPoolExecutor(max_workers=4)
        futures = {}
        for item in request.session.items:
            if item.cls is request.cls:
                name = item.callspec.params["name"]
                dir_fixture = item.callspec.params["folder"]
                data_dir = request.getfixturevalue(dir_fixture)
                futures[name, dir_fixture] = pool.submit(
                    check, spark.newSession(), name, data_dir
                )
        yield futures
        pool.shutdown(cancel_futures=True)

    @pytest.mark.parametrize("name, folder", CASES)
    def test_equals_duckdb(self, comparisons, name, folder):
        comparisons[name, folder].result()


@pytest.mark.parametrize("name", JOBS_REQUIRING_DELIVERY)
def test_ingest_jobs_raise_on_missing_delivery(spark, empty_dir, name):
    with pytest.raises(MissingDelivery):
        QUERIES[name](spark, empty_dir)


@pytest.mark.parametrize("name", WITH_LOOKUPS)
def test_lookups_too_large_to_broadcast(spark, awkward_dir, no_broadcast, name):
    check(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name", ["gap_sessions", "action_transitions", "listening_time"]
)
def test_skewed_key_handling_matches_reference_sql(spark, any_dir, configure, name):
    configure(PROBE_SHARE_SETTING, "1.0")
    configure("spark.sql.shuffle.partitions", "50")
    check(spark, name, any_dir)
