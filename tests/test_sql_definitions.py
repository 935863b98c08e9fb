"""Test every query against its SQL definition on sample, messy and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketloom import catalog
from tests.support import (
    assert_matches_sql,
    data_folder,
    get_physical_plan,
    collect_rows,
    write_tables,
)

QUERIES = catalog.queries()
DEFINITIONS = catalog.sql_definitions()

# Physical plan operators that indicate a join without equi-join keys or a Python UDF.
UNSCALABLE_STEPS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def folder(request, messy, tmp_path_factory):
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"))
    return messy if request.param == "messy" else data_folder("sf0.01")


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run the selected queries concurrently, since each mostly waits on small Spark jobs."""

    def run_query(name):
        df = QUERIES[name](spark.newSession(), folder)
        return df.columns, collect_rows(df), get_physical_plan(df)

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(reversed(QUERIES)))
def test_query_has_scalable_plan_and_matches_sql(results, folder, name):
    columns, rows, plan = results[name].result()
    assert not [operator for operator in UNSCALABLE_STEPS if operator in plan]
    if name in DEFINITIONS:
        assert_matches_sql(columns, rows, DEFINITIONS[name], folder)
