"""Compare each catalog query with its brute-force SQL on regular, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from kinrank.plans.catalog import QUERIES
from kinrank.sources.scratch import materialize, scratch_scope
from tests.helpers import assert_matches_sql, data_dir, get_physical_plan

CASES = [
    (tables, name)
    for tables in ("ordinary", "odd", "empty")
    for name, query in QUERIES.items()
    if query.sql or tables != "ordinary"
]
UNSCALABLE_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"]


def assert_scalable(df) -> None:
    plan = get_physical_plan(df)
    assert plan.startswith("== Physical Plan ==")
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan], plan


@pytest.fixture(scope="module")
def guarded_writes():
    """Assert that every write has a scalable plan, including scratch tables and micro-batches."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert_scalable(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


@pytest.fixture(scope="module")
def checks(request, spark, spark_at_scale, odd_dir, empty_dir, guarded_writes):
    """Run the selected cases concurrently, since one case has too little data to use all cores."""
    setups = {
        "ordinary": (spark, data_dir("sf0.01")),
        "odd": (spark_at_scale, odd_dir),
        "empty": (spark, empty_dir),
    }

    @scratch_scope()
    def check_query(tables: str, name: str) -> None:
        session, folder = setups[tables]
        query = QUERIES[name]
        result = query.run(session, folder)
        assert_scalable(result)
        rows = (
            assert_matches_sql(result, query.sql, folder)
            if query.sql
            else result.collect()
        )
        assert bool(rows) == (tables != "empty")

    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.function is test_query
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(check_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query(checks, tables, name):
    checks[tables, name].result()


def test_detects_unscalable_intermediate_plan(spark, guarded_writes):
    with pytest.raises(AssertionError, match="BroadcastNestedLoopJoin"):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
