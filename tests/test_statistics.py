import math
import random
from decimal import Decimal

import pandas as pd
import pytest

from marketloom.operators.outliers import box_statistics, flag_outliers
from marketloom.operators.profiling import column_profile, table_summary
from marketloom.operators.statistics import (
    correlations,
    describe,
    describe_all,
    histograms,
)
from marketloom.schemas import MONEY
from tests.support import create_df, collect_rows


def column(spark, values, dtype="double"):
    return create_df(spark, [(value,) for value in values], {"v": dtype})


def bin_counts(df, bins):
    return [row.n for row in histograms(df, bins=bins).orderBy("bin").collect()]


def test_bins_are_left_closed_and_last_bin_includes_maximum(spark):
    assert bin_counts(column(spark, [0.0, 5.0, 10.0, None, math.nan]), 2) == [1, 2]


@pytest.mark.parametrize("offset", [0, 1_000_000])
def test_decimals_on_bin_edges_avoid_floating_point_error(spark, offset):
    amounts = [offset + Decimal(step) / 100 for step in range(61)]
    assert bin_counts(column(spark, amounts, MONEY), 60) == [1] * 59 + [2]


def test_histogram_of_constant_column_uses_unit_range(spark):
    histogram_df = histograms(column(spark, [7.0, 7.0]), bins=2).orderBy("bin")
    assert collect_rows(histogram_df) == [("v", 1, 6.5, 7.0, 0), ("v", 2, 7.0, 7.5, 2)]


def test_box_statistics(spark):
    stats_df = box_statistics(column(spark, [1, 2, 3, 4, 100, None], MONEY))
    assert collect_rows(stats_df) == [("v", 2, 3, 4, -1, 7, 1, 4, 1, Decimal("16.67"))]


def test_iqr_boundary_and_missing_values_are_not_outliers(spark):
    values = [-1.5, 1.0, 2.0, 2.0, 3.0, 4.0, 4.0, 7.0, 7.5, None, math.nan]
    outliers_df = flag_outliers(column(spark, values), "v").filter("is_outlier")
    assert sorted(row.v for row in outliers_df.collect()) == [-1.5, 7.5]


def test_stddev_is_numerically_stable_for_large_values(spark):
    df = column(spark, [2**50 + step for step in (1, 2, 3)], "bigint")
    assert describe(df).first().std == pytest.approx(1, rel=1e-12)


def test_handles_dots_and_backticks_in_column_names(spark):
    df = column(spark, [1.0, math.nan]).selectExpr(
        "v AS `a.b`", "'x' AS `the ``name```"
    )
    column_stats = {row.column_name: row for row in describe_all(df).collect()}
    assert (column_stats["a.b"].nulls, column_stats["the `name`"].top_freq) == (1, 2)
    assert collect_rows(table_summary({"t": df})) == [("t", 2, 2, 1)]
    assert [row.n_unique for row in column_profile({"t": df}).collect()] == [1, 1]


def test_correlations_use_pairwise_complete_rows(spark):
    rng = random.Random(5)
    rows = [
        (
            x := rng.random(),
            rng.choice([None, x + rng.random()]),
            rng.choice([math.nan, -x]),
            0.1,
        )
        for _ in range(200)
    ]
    schema = dict.fromkeys(["x", "y", "z", "constant"], "double")
    expected = pd.DataFrame(rows, columns=list(schema), dtype=float).corr()
    matrix = correlations(
        create_df(spark, rows, schema).repartition(3), list(schema)
    ).collect()
    assert len(matrix) == 16
    for a, b, value in matrix:
        assert value == (
            None if "constant" in (a, b) else pytest.approx(expected[a][b])
        )
