"""Run every catalog query on four datasets, checking that its plan avoids slow operators and its result matches its SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tenderloom import sql
from tenderloom.catalog import get_all_queries
from tests import odd_data
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    get_physical_plan,
    write_tables,
)

QUERIES = get_all_queries()
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module", params=["generated", "odd", "odd_as_if_huge", "empty"])
def runs(request, spark, data_dir, tmp_path_factory):
    """Yield the data directory and a future for each selected query.

    Queries run concurrently because a single small query would leave most cores idle.
    """
    session = spark.newSession()
    tmp_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "odd":
        data_dir = odd_data.write_edge_case_tables(tmp_dir)
    elif request.param == "odd_as_if_huge":
        data_dir = odd_data.write_edge_case_tables(tmp_dir, seed=2)
        for setting in (
            LARGE_SCALE_CONF | {"spark.sql.session.timeZone": "Pacific/Apia"}
        ).items():
            session.conf.set(*setting)
    elif request.param == "empty":
        data_dir = write_tables(tmp_dir)

    def run_query(name):
        result_df = QUERIES[name](session, data_dir)
        return get_physical_plan(result_df), result_df.toArrow()

    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    selected_queries = dict.fromkeys(
        test.callspec.params["name"] for test in module_tests
    )
    with ThreadPoolExecutor(4) as pool:
        yield data_dir, {
            name: pool.submit(run_query, name) for name in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_avoids_slow_operators_and_matches_sql(runs, name):
    data_dir, futures = runs
    plan, result = futures[name].result()
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
    if sql.has_statement(QUERIES[name]):
        assert_matches_sql(result, QUERIES[name], data_dir)
