"""Test that multi-stage jobs return the same rows under repeated executor loss."""

import pytest

from marketloom import catalog
from tests.support import (
    assert_matches_sql,
    data_folder,
    losing_executors,
    collect_rows,
)


@pytest.mark.parametrize(
    "name",
    [
        "rfm_segmentation",
        "money_describe",
        "fact_incremental_merge",
        "stream_monthly_active",
    ],
)
def test_results_are_correct_after_executor_loss(spark, name):
    folder = data_folder("sf0.01")
    with losing_executors(spark):
        result = catalog.queries()[name](spark, folder)
        rows = collect_rows(result)
    assert_matches_sql(result.columns, rows, catalog.sql_definitions()[name], folder)
