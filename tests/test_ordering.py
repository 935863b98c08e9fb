"""Test ranks and quantiles across range partitions against Python reference implementations."""

import math
import random
import re
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from marketloom.operators.ordering import SortedRows
from marketloom.operators.quantiles import (
    column_quantiles,
    fill_with_group_median,
    grouped_quantiles,
    with_quantile_bins,
)
from marketloom.operators.ranking import (
    top_n_by_dense_rank,
    top_percent,
    with_ntiles,
    with_rank_scores,
)
from marketloom.schemas import MONEY
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_rows

PEOPLE_SCHEMA = {"id": "string", "value": "int"}


def people(n, seed=0):
    """Generate ``n`` rows in random order, with about a third tied on one value and a few nulls."""
    rng = random.Random(seed)
    rows = [
        (f"{i:04}", rng.choice([1, 1, 1, None, *rng.sample(range(50), 5)]))
        for i in range(n)
    ]
    return rng.sample(rows, n)


def nulls_last(row):
    return row[1] is None, row[1] or 0, row[0] is None, row[0] or ""


def expected_ntiles(n, n_tiles):
    return [
        tile + 1
        for tile in range(n_tiles)
        for _ in range(n // n_tiles + (tile < n % n_tiles))
    ]


def test_positions_continue_across_partitions_and_reset_per_group(unmerged):
    rows = [
        (group, value, 1 + value % 3) for group in ("a", None) for value in range(60)
    ]
    df = create_df(
        unmerged, rows, {"g": "string", "value": "int", "w": "int"}
    ).repartition(3)
    numbered = SortedRows(df, ["value"], ["g"], "w").numbered()
    expected = [
        (g, v, w, 120, sum(1 + n % 3 for n in range(v + 1))) for g, v, w in rows
    ]
    assert numbered.columns == ["g", "value", "w", "population", "position"]
    assert_same_rows(collect_rows(numbered), expected)


@pytest.mark.parametrize("n, levels", [(2, 5), (7, 5), (301, 5), (100, 4)])
def test_rank_scores(unmerged, n, levels):
    rows = people(n, seed=n)
    ranked = sorted((row for row in rows if row[1] is not None), key=nulls_last)
    scores = {
        row[0]: max(1, math.ceil(levels * rank / (len(ranked) - 1)))
        for rank, row in enumerate(ranked)
    }
    scored = with_rank_scores(
        create_df(unmerged, rows, PEOPLE_SCHEMA), {"s": col("value")}, "id", levels
    )
    assert_same_rows(
        collect_rows(scored), [(*row, scores.get(row[0], 3)) for row in rows]
    )


def test_rank_scores_and_ntiles_distribute_remainder_rows_differently(spark):
    df = create_df(spark, [(str(i), i) for i in range(7)], PEOPLE_SCHEMA)
    scored = with_rank_scores(df, {"score": col("value")}, "id", 5)
    rows = with_ntiles(scored, {"tile": col("value")}, "id", 5).orderBy("id").collect()
    assert [row.score for row in rows] == [1, 1, 2, 3, 4, 5, 5]
    assert [row.tile for row in rows] == [1, 1, 2, 2, 3, 4, 5]


def test_single_non_null_value_gets_middle_score(spark):
    df = create_df(spark, [("a", 9), ("b", None)], PEOPLE_SCHEMA)
    scored = with_rank_scores(df, {"s": col("value")}, "id", 5)
    assert {row.s for row in scored.collect()} == {3}


@pytest.mark.parametrize("n", [2, 203])
def test_ntiles_sort_null_values_and_ids_last(unmerged, n):
    rows = [*people(n), (None, 1)]
    result = with_ntiles(
        create_df(unmerged, rows, PEOPLE_SCHEMA), {"tile": col("value")}, "id", 5
    )
    expected = zip(sorted(rows, key=nulls_last), expected_ntiles(len(rows), 5))
    assert_same_rows(collect_rows(result), [(*row, tile) for row, tile in expected])


@pytest.mark.parametrize(
    "nulls_first, tiles", [([], [2, 2, 3, 3, 1, 1]), (["t"], [1, 1, 2, 2, 3, 3])]
)
def test_null_values_can_span_multiple_ntiles(spark, nulls_first, tiles):
    df = create_df(spark, list(zip("abcdef", [None] * 4 + [7, 8])), PEOPLE_SCHEMA)
    result = with_ntiles(df, {"t": col("value")}, "id", 3, nulls_first)
    assert [row.t for row in result.orderBy("id").collect()] == tiles


def test_top_percent_does_not_split_ties(unmerged):
    rows = sorted(people(200), key=nulls_last)
    values = [value for _, value in rows]
    expected = [
        (*row, values.index(row[1]), tile)
        for row, tile in zip(rows, expected_ntiles(200, 10))
        if values.index(row[1]) / 199 >= 0.7
    ]
    top = top_percent(
        create_df(unmerged, rows, PEOPLE_SCHEMA), "value", "id", share=0.3, tiles=10
    )
    assert_same_rows(
        collect_rows(top.select("id", "value", "n_lower", "tile")), expected
    )


def test_top_n_by_dense_rank_keeps_ties_and_ranks_nulls_first(spark):
    rows = [("a", None), ("b", None), ("c", 9), ("d", 9), ("e", 7), ("f", 1)]
    top = top_n_by_dense_rank(create_df(spark, rows, PEOPLE_SCHEMA), "value", 3)
    assert sorted(collect_rows(top.select("id", "rank"))) == list(
        zip("abcde", [1, 1, 2, 2, 3])
    )


def test_grouped_quantiles_match_numpy(unmerged):
    rng = random.Random(3)
    groups = {
        "hot": [rng.choice([5.0, rng.lognormvariate(0, 2)]) for _ in range(900)],
        None: [rng.uniform(-1, 1) for _ in range(40)],
        "one": [2.5],
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    rows += [("hot", None), ("hot", math.nan), ("nothing", None)]
    probabilities = {"low": 0, "third": 1 / 3, "median": 0.5, "p99": 0.99, "high": 1}
    df = create_df(unmerged, rows, {"g": "string", "v": "double"})
    expected = [
        (g, *np.quantile(v, list(probabilities.values())).tolist())
        for g, v in groups.items()
    ]
    assert_same_rows(
        collect_rows(grouped_quantiles(df, "v", ["g"], probabilities)), expected
    )


def test_grouped_quantiles_use_equi_join_on_group_key(unmerged):
    df = unmerged.range(100).selectExpr("id % 50 AS g", "id AS v")
    plan = get_physical_plan(grouped_quantiles(df, "v", ["g"], {"median": 0.5}))
    assert re.search(r"Left keys.*\bg#", plan) and "Join condition: None" in plan


def test_quantiles_of_money_are_exact_decimals(spark):
    df = create_df(spark, [(1,), (2,), (3,), (10,)], {"v": MONEY, "unset": MONEY})
    assert column_quantiles([df], [0.25, 0.5, 0.9]) == {
        "v": (Decimal("1.75"), Decimal("2.5"), Decimal("7.9")),
        "unset": (None, None, None),
    }


def test_out_of_range_quantile_probability_raises(spark):
    with pytest.raises(ValueError):
        column_quantiles([spark.range(3)], [50])


def test_quantile_bins_keep_equal_values_together(spark):
    ages = create_df(
        spark, [(age,) for age in (20, 20, 20, 30, 60, None)], {"age": "int"}
    )
    binned = with_quantile_bins(ages, "age", ["a", "b", "c", "d"], "bin")
    assert dict(collect_rows(binned)) == {20: "a", 30: "c", 60: "d", None: None}


def test_value_on_tertile_boundary_falls_in_lower_bin(spark):
    binned = with_quantile_bins(spark.range(4), "id", ["a", "b", "c"], "bin")
    assert dict(collect_rows(binned)) == {0: "a", 1: "a", 2: "b", 3: "c"}


def test_group_median_imputes_only_missing_values_with_non_null_group_key(spark):
    rows = [
        ("a", 3.0),
        ("a", 5.0),
        ("a", None),
        ("a", math.nan),
        ("b", None),
        (None, 1.0),
        (None,),
    ]
    filled = fill_with_group_median(
        create_df(spark, rows, {"g": "string", "v": "double"}), "v", "g"
    )
    assert_same_rows(
        collect_rows(filled),
        [
            ("a", 3.0),
            ("a", 5.0),
            ("a", 4.0),
            ("a", 4.0),
            ("b", None),
            (None, 1.0),
            (None, None),
        ],
    )
