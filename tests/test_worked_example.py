"""Hand-computed results for three orders, to catch errors shared by a query and its reference SQL."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from marketloom.reports import customers, kpis, trends
from marketloom.reports.views import query_view
from marketloom.rfm.metrics import buyer_metrics
from marketloom.rfm.scoring import quintile_cells
from marketloom.warehouse.star import DerivedStar
from tests.support import collect_rows, write_tables


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    def make_order(number, month, day):
        due_date = datetime(2018, month, day + 5)
        timestamps = (
            datetime(2018, month, day, 9),
            due_date.replace(hour=15),
            due_date,
        )
        return (f"o{number}", f"c{number}", "delivered", *timestamps)

    raw_dir = write_tables(
        tmp_path_factory.mktemp("example"),
        customers=[("c1", "u1"), ("c2", "u1"), ("c3", "u2")],
        market_orders=[make_order(1, 1, 5), make_order(2, 3, 10), make_order(3, 3, 20)],
        order_items=[
            ("o1", 1, "p", "s", 60, 10),
            ("o1", 2, "p", "s", 20, 10),
            ("o2", 1, "p", "s", 40, 10),
            ("o3", 1, "p", "s", 25, 5),
        ],
        order_payments=[
            ("o1", "voucher", 1, 50),
            ("o1", "credit_card", 3, 50),
            ("o2", "boleto", 1, 50),
            ("o3", "credit_card", 1, 30),
        ],
        order_reviews=[("o1", 2), ("o1", 3), ("o2", 3), ("o2", 4)],
    )
    return DerivedStar.from_parquet(spark, raw_dir)


def test_lines_include_order_payment_and_review_score_rounded_half_even(star):
    lines_df = star.fact("order_id", "payment_value", "payment_type", "review_score")
    assert sorted(collect_rows(lines_df)) == [
        ("o1", 100, "credit_card", 2),
        ("o1", 100, "credit_card", 2),
        ("o2", 50, "boleto", 4),
        ("o3", 30, "credit_card", None),
    ]


def test_payments_are_double_counted_at_line_grain_but_not_order_grain(star):
    assert query_view(star, "v_kpi_overview").first().total_revenue == 280
    assert query_view(star, "v_kpi_overview", "order").first().total_revenue == 180
    for view_name in (
        "v_revenue_by_month",
        "v_revenue_by_state",
        "v_payment_type_split",
    ):
        assert (
            sum(row.revenue for row in query_view(star, view_name, "order").collect())
            == 180
        )
    assert max(collect_rows(customers.top_customers(star).select("total_spend"))) == (
        250,
    )
    assert max(
        collect_rows(customers.top_customers(star, 1, "order").select("total_spend"))
    ) == (150,)


def test_scorecard_counts_each_payment_and_unique_customer_once(star):
    raw = star.raw
    scorecard_df = kpis.sales_scorecard(
        raw["market_orders"], raw["order_payments"], raw["customers"]
    )
    assert collect_rows(scorecard_df) == [(180, 3, 60.0, 2, 50.0)]


def test_monthly_growth_skips_months_without_orders(star):
    assert collect_rows(trends.monthly_growth(star)) == [
        (2018, 1, 80, 80, None, None),
        (2018, 3, 65, 145, 80, Decimal("-18.75")),
    ]


def test_cohort_retention_omits_months_without_purchases(star):
    january = date(2018, 1, 1)
    march = date(2018, 3, 1)
    assert collect_rows(customers.cohort_retention(star)) == [
        (january, 0, 1, 1, 100),
        (january, 2, 1, 1, 100),
        (march, 0, 1, 1, 100),
    ]


def test_rfm_variants_differ_in_monetary_value(star):
    assert sorted(collect_rows(buyer_metrics(star))) == [
        ("u1", 10, 2, 150),
        ("u2", 0, 1, 30),
    ]
    assert sorted(collect_rows(quintile_cells(star))) == [
        ("u1", 10, 2, 250, 1, 2, 2, "122"),
        ("u2", 0, 1, 30, 2, 1, 1, "211"),
    ]


def test_rolling_revenue_is_null_for_empty_window(star):
    raw = star.raw
    rolling_by_date = dict(
        collect_rows(kpis.rolling_revenue(raw["market_orders"], raw["order_payments"]))
    )
    assert [rolling_by_date[date(2018, *day)] for day in ((2, 3), (2, 4), (3, 20))] == [
        100,
        None,
        80,
    ]


def test_delivery_on_due_date_is_on_time_by_date_but_late_by_timestamp(star):
    assert query_view(star, "v_delivery_metrics").first().on_time_rate == 100
    assert collect_rows(kpis.delivery_performance(star.raw["market_orders"])) == [
        (0.0, Decimal("5.25"))
    ]
