import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from marketloom.rfm import queries
from marketloom.rfm.metrics import CUSTOMER_KEY, compute_rfm
from marketloom.rfm.scoring import (
    SCORED_METRICS,
    approx_score_rfm,
    assign_segment,
    score_rfm,
    segment_sales,
)
from marketloom.rfm.summaries import segment_actions, segment_headlines
from marketloom.schemas import MONEY, TIMESTAMP
from tests.support import assert_same_rows, data_folder, create_df, collect_rows

RFM_SCHEMA = {
    CUSTOMER_KEY: "string",
    "recency": "int",
    "frequency": "bigint",
    "monetary": MONEY,
}
SUMMARY_SCHEMA = {"segment": "string", "n_customers": "bigint", "total_monetary": MONEY}
CUSTOM_COLUMN_NAMES = {
    "customer_col": "who",
    "order_col": "bill",
    "date_col": "at",
    "monetary_col": "sum",
}


@pytest.fixture
def lines(spark):
    rows = [
        ("ann", "1", datetime(2024, 1, 1, 23), 30),
        ("ann", "1", datetime(2024, 1, 1, 23), 30),
        ("ann", "2", None, 5),
        ("bo", "3", datetime(2024, 1, 11, 1), None),
        ("cy", "4", None, 1),
        (None, "5", datetime(2030, 1, 1), 9),
    ]
    return create_df(
        spark, rows, {"who": "string", "bill": "string", "at": TIMESTAMP, "sum": MONEY}
    )


def test_compute_rfm_with_custom_column_names(lines):
    metrics_df = compute_rfm(lines, **CUSTOM_COLUMN_NAMES)
    assert metrics_df.columns == ["who", "recency", "frequency", "monetary"]
    assert_same_rows(
        collect_rows(metrics_df),
        [("ann", 9, 2, 35), ("bo", 0, 1, 0), ("cy", None, 1, 1)],
    )


def test_snapshot_date_does_not_filter_later_orders(lines):
    recency_df = compute_rfm(lines, date(2024, 1, 6), **CUSTOM_COLUMN_NAMES).select(
        "who", "recency"
    )
    assert dict(collect_rows(recency_df)) == {"ann": 4, "bo": -6, "cy": None}


def test_recency_uses_calendar_days_for_date_columns(lines):
    dated_df = lines.withColumn("at", lines["at"].cast("date"))
    recency_df = compute_rfm(dated_df, **CUSTOM_COLUMN_NAMES).select("who", "recency")
    assert dict(collect_rows(recency_df)) == {"ann": 10, "bo": 0, "cy": None}


def test_segment_sales_with_custom_schema(spark):
    rows = [
        *[(1, 10, datetime(2024, 1, 1, 12), 10.005)] * 3,
        (2, 10, None, math.nan),
        (3, 9, datetime(2024, 1, 4, 11), 7.0),
        (4, 100, None, None),
        (5, None, datetime(2030, 1, 1), 1.0),
        (None, 11, datetime(2030, 1, 1), 1.0),
    ]
    sales_df = create_df(
        spark, rows, {"bill": "int", "who": "bigint", "at": TIMESTAMP, "due": "double"}
    )
    segmented_df = segment_sales(
        sales_df, buyer="who", order="bill", time="at", amount="due"
    )
    assert sorted(collect_rows(segmented_df)) == [
        (9, 0, 1, 7, 5, 1, 3, "Others"),
        (10, 2, 2, Decimal("10.01"), 1, 5, 5, "Can't Lose Them"),
        (100, None, 1, 0, 3, 3, 1, "Potential Loyalist"),
    ]


def test_missing_column_error_includes_column_name(lines):
    with pytest.raises(KeyError, match="payment_value"):
        compute_rfm(lines)
    with pytest.raises(KeyError, match="recency"):
        score_rfm(lines)


def test_frequency_ties_are_broken_by_customer_id(spark):
    rfm_df = create_df(spark, [(f"u{n}", n, 1, 9 - n) for n in range(10)], RFM_SCHEMA)
    scored = score_rfm(rfm_df).orderBy("customer_unique_id").collect()
    ascending = [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    assert [row.f_score for row in scored] == ascending
    assert (
        [row.r_score for row in scored]
        == [row.m_score for row in scored]
        == ascending[::-1]
    )


def test_assigns_segment_for_every_score_combination(spark):
    score_pairs = [(r, f) for r in range(5, 0, -1) for f in range(1, 6)]
    segments = assign_segment(
        create_df(spark, score_pairs, {"r_score": "int", "f_score": "int"})
    ).collect()
    assert [
        [row.segment for row in segments[start : start + 5]]
        for start in range(0, 25, 5)
    ] == [
        ["Others"] * 3 + ["Loyal", "Champions"],
        ["Potential Loyalist"] * 3 + ["Loyal", "Loyal"],
        ["Potential Loyalist"] * 3 + ["At Risk", "At Risk"],
        ["Hibernating"] * 3 + ["At Risk", "Can't Lose Them"],
        ["Lost", "Hibernating", "Hibernating", "Others", "Can't Lose Them"],
    ]


def test_unknown_segment_defaults_to_monitor_and_missing_segments_to_zero(spark):
    summary_df = create_df(
        spark, [("Seasonal", 3, 70), ("At Risk", 1, 30)], SUMMARY_SCHEMA
    )
    assert segment_actions(summary_df).first().action == "monitor"
    assert collect_rows(segment_headlines(summary_df)) == [(4, 2, 100, 1, 30, 30, 0, 0)]


def assert_scores_are_close(rows):
    """Assert that every score is within 1% rank error and that the quintiles are evenly sized."""
    for score_col, metric in SCORED_METRICS.items():
        sign = -1 if metric == "recency" else 1
        non_null = [
            (sign * row[metric], row[score_col])
            for row in rows
            if row[metric] is not None
        ]
        values, n = sorted(value for value, _ in non_null), len(non_null)
        assert all(row[score_col] == 3 for row in rows if row[metric] is None or n == 1)
        if n < 2:
            continue
        score_by_rank = [max(1, math.ceil(5 * rank / (n - 1))) for rank in range(n)]
        rank_tolerance = n // 100
        for value, score in set(non_null):
            start = bisect_left(values, value)
            end = bisect_right(values, value)
            assert (
                score
                in score_by_rank[max(start - rank_tolerance, 0) : end + rank_tolerance]
            )
        sizes = Counter(score for _, score in non_null)
        assert all(
            abs(sizes[quintile] - n / 5) <= n / 100 + 2 for quintile in range(1, 6)
        )


def test_approx_scores_on_sample_data(spark, messy):
    for folder in (data_folder("sf0.1"), messy):
        assert_scores_are_close(queries.approx_rfm_scores(spark, folder).collect())


@pytest.mark.parametrize("n", [1, 2, 3, 7])
def test_approx_scores_with_few_customers(spark, n):
    rfm_df = create_df(
        spark, [(f"u{i}", i or None, 1, i / 100) for i in range(n)], RFM_SCHEMA
    )
    assert_scores_are_close(approx_score_rfm(rfm_df).collect())
