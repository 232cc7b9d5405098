"""Every query with reference SQL matches that SQL's result and has a scalable physical plan."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_same_rows, physical_plan, run_sql
from touchledger.queries import get_all_queries, build_standalone_sql, find_sql_files

QUERIES = get_all_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & find_sql_files().keys())
UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|ExistingRDD"
)

# Queries that return rows or write intermediate tables even when the input is empty.
EMPTY_INPUT_QUERIES = (
    "check_report_totals",
    "check_revenue_conserved",
    "check_suite",
    "cross_device_attribution",
    "metrics_overall",
    "refresh_report",
    "revenue_bridge",
    "source_defect_report",
)


def pytest_generate_tests(metafunc):
    """Parametrize the comparisons by dataset and query.

    Every query with reference SQL runs on the edge-case dataset. On the sample dataset,
    check_suite replaces the individual checks by default.
    """
    if "comparisons" not in metafunc.fixturenames:
        return
    sample_queries = [
        "check_suite",
        *[name for name in QUERIES_WITH_SQL if not name.startswith("check_")],
    ]
    queries = {
        "odd_dir": QUERIES_WITH_SQL,
        "sample_dir": sample_queries,
        "empty_dir": EMPTY_INPUT_QUERIES,
    }
    if metafunc.config.getoption("thorough", default=False):
        queries = dict.fromkeys(queries, QUERIES_WITH_SQL)
    metafunc.parametrize(
        ("data", "name"), [(data, name) for data in queries for name in queries[data]]
    )


def assert_scalable(df):
    assert not UNSCALABLE_PLAN_PATTERN.findall(physical_plan(df))


def compare(spark, name, folder):
    result_df = QUERIES[name](spark, folder)
    assert_scalable(result_df)
    assert_same_rows(result_df, run_sql(build_standalone_sql(name), folder))


@pytest.fixture(scope="module")
def comparisons(request, spark, splitting_spark):
    """Yield a future for each selected comparison, keyed by query name and dataset.

    Comparisons run concurrently because one small query leaves most cores idle. The edge-case
    dataset uses a low skew threshold to exercise both the skewed and non-skewed code paths.
    """
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        assert_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    def clone_session(base_session):
        session = base_session.newSession()
        for key, value in (
            base_session.conf.getAll.items() - session.conf.getAll.items()
        ):
            session.conf.set(key, value)
        return session

    cases = [
        t.callspec.params
        for t in request.session.items
        if "comparisons" in t.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        for case in cases:
            name, data = case["name"], case["data"]
            session = clone_session(splitting_spark if data == "odd_dir" else spark)
            futures[name, data] = pool.submit(
                compare, session, name, request.getfixturevalue(data)
            )
        yield futures
        pool.shutdown(cancel_futures=True)


def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
