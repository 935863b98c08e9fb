"""Test reports against hand-calculated results for five orders and eight purchases.

The input covers ties, nulls, duplicates and amounts that fall exactly on a rounding midpoint.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal as D

import pytest

from marketloom import catalog
from tests.support import assert_same_rows, collect_rows, write_tables

JAN = date(2023, 1, 1)
MAR = date(2023, 3, 1)
APR = date(2023, 4, 1)
NEXT_JAN = date(2024, 1, 1)


def order(number, status, *timestamps):
    """Build an order row from purchase, delivery and estimated delivery times, in that order."""
    return (
        f"o{number}",
        f"c{number}",
        status,
        *map(datetime.fromisoformat, timestamps),
    )


TABLES = {
    "customers": [
        ("c1", "u1", None, None, "AA"),
        ("c2", "u1", None, None, "AA"),
        ("c3", "u2", None, None, None),
        ("c4", "u3", None, None, "AA"),
        ("c5", "u4", None, None, "BB"),
    ],
    "market_orders": [
        order(1, "delivered", "2023-01-10", "2023-01-15 12:00", "2023-01-15"),
        order(2, "delivered", "2023-03-01", "2023-03-11 12:00", "2023-03-10"),
        order(3, "delivered", "2023-04-01", "2023-04-03"),
        order(4, "delivered", "2024-01-05", "2024-01-04", "2024-01-20"),
        order(5, "canceled"),
    ],
    "order_items": [
        ("o1", 1, "p1", "s1", 10, 1),
        ("o1", 2, "p2", "s1", 10, 1),
        ("o2", 1, "p1", "s1", None, 2),
        ("o3", 1, "p3", "s2", None, 0),
        ("o3", 2, "p1", "s2", 199.99, 0),
        ("o4", 1, "p1", "s2", 0.01, None),
        ("o5", 1, "p1", "s3", 100, 0),
    ],
    "order_payments": [
        ("o1", "voucher", 1, 400),
        ("o1", "voucher", 1, 400),
        ("o2", "credit_card", 3, 799),
        ("o3", "boleto", None, None),
        ("o4", "credit_card", 2, 50.01),
        ("o5", "boleto", 1, 10),
    ],
    "order_reviews": [
        *[("o1", 4), ("o1", 5)],
        *[("o2", 1), ("o2", 2)],
        ("o3", None),
        *[("o4", 3), ("o4", 4)],
    ],
    "products": [
        ("p1", "casa", 1, 1, 1, 100.0, 10.0, 10.0, 10.0),
        ("p2", "moda", 1, 1, 1, math.nan, 10.0, None, 10.0),
        ("p3", "raro"),
    ],
    "category_translation": [("casa", "home"), ("moda", "fashion"), ("unused", None)],
    "sellers": [("s1", None, None, "AA"), ("s2",), ("s3", None, None, "BB")],
    "geolocation": [
        *[("01", 1.0, 2.0), ("01", math.nan, 5.0)],
        *[("02", 0.0, 0.0), ("02", 9.0, 9.0)],
        (None, 3.0, 3.0),
    ],
    "shoppers": [
        (1, 20, "F", "Hat", "Wear", 10, 3.0, "Yes", "Standard", "Yes", None, 1),
        (2, 30, "F", "Hat", "Wear", 10.01, 3.01, "Yes", "Standard", "No", None, 2),
        (3, 30, "M", "Tie", "Wear", 20, None, "No", "Express", "Yes", None, 10),
        (3, 30, "M", "Tie", "Wear", 20, None, "No", "Express", "Yes", None, 10),
        (
            None,
            60,
            None,
            "Cap",
            "Wear",
            39.99,
            math.nan,
            None,
            "express",
            "Yes",
            None,
            11,
        ),
        (6, None, "X", "Bag", "Wear", None, 1.0, "Maybe", None, None, None, 0),
        (7, 40, "M", None, None, None, None, "No", "Express", "yes", None, None),
        (8, 50, "M", "Sock", "Feet", None, 1.0, "No", None, "No", None, 5),
    ],
}

# Order lines with a purchase date, as (month, state, category, price).
LINES = [
    (JAN, "AA", "home", 10),
    (JAN, "AA", "fashion", 10),
    (MAR, "AA", "home", None),
    (APR, None, "unknown", None),
    (APR, None, "home", D("199.99")),
    (NEXT_JAN, "AA", "home", D("0.01")),
]

EXPECTED = {
    "seller_scorecard": [
        ("s1", "AA", 3, 2, 20, 3, D("66.67"), D("3.33")),
        ("s2", None, 3, 2, 200, 3, D("33.33"), 4),
        ("s3", "BB", 1, 1, 100, 0, None, None),
    ],
    "seller_state_on_time": [("AA", 3, 2, D("66.67")), (None, 3, 1, D("33.33"))],
    "category_delivery_time": [("home", 4, 4), ("fashion", 1, 5), ("unknown", 1, 2)],
    "delivery_delay_reviews": [
        ("AA", False, 1, 5.5, 1, 4.5),
        ("AA", True, 1, 10.5, 1, 1.5),
    ],
    "review_delivery_regression": [("AA", 2, -0.6, 7.8, 1.0)],
    "best_category_per_quarter": [
        (2023, 1, "fashion", 10),
        (2023, 2, "unknown", None),
        (2024, 1, "home", D("0.01")),
    ],
    "seasonality": [
        (1, "January", 2, D("20.01"), D("10.01")),
        (3, "March", 1, None, None),
        (4, "April", 1, D("199.99"), D("199.99")),
    ],
    "installments_by_review": [(2, 1, 3, 799), (4, 3, D("1.33"), 550)],
    "kpi_category_mix": [
        ("home", 310, D("96.88")),
        ("fashion", 10, D("3.13")),
        ("unknown", None, None),
    ],
    "kpi_mom_growth": [
        (JAN, 800, None),
        (MAR, 799, D("-0.13")),
        (APR, None, None),
        (NEXT_JAN, D("50.01"), None),
        (None, 10, -80),
    ],
    "monthly_trend": [(MAR, 1, 799, True), (APR, 1, 0, False)],
    "v_kpi_overview_per_order": [(5, D("1659.01"), 331.802, 5, 3.5)],
    "dashboard_slices": [
        ("all", None, None, None, 6, 4, 3, 220),
        ("m", JAN, None, None, 2, 1, 1, 20),
        ("m", MAR, None, None, 1, 1, 1, None),
        ("m", APR, None, None, 2, 1, 1, D("199.99")),
        ("m", NEXT_JAN, None, None, 1, 1, 1, D("0.01")),
        ("s", None, "AA", None, 4, 3, 2, D("20.01")),
        ("s", None, None, None, 2, 1, 1, D("199.99")),
        ("c", None, None, "home", 4, 4, 3, 210),
        ("c", None, None, "fashion", 1, 1, 1, 10),
        ("c", None, None, "unknown", 1, 1, 1, None),
        ("ms", JAN, "AA", None, 2, 1, 1, 20),
        ("ms", MAR, "AA", None, 1, 1, 1, None),
        ("ms", APR, None, None, 2, 1, 1, D("199.99")),
        ("ms", NEXT_JAN, "AA", None, 1, 1, 1, D("0.01")),
        ("sc", None, "AA", "home", 3, 3, 2, D("10.01")),
        ("sc", None, "AA", "fashion", 1, 1, 1, 10),
        ("sc", None, None, "unknown", 1, 1, 1, None),
        ("sc", None, None, "home", 1, 1, 1, D("199.99")),
        *(
            ("mc", month, None, category, 1, 1, 1, price)
            for month, _, category, price in LINES
        ),
        *(("msc", *dimensions, 1, 1, 1, price) for *dimensions, price in LINES),
    ],
    "geo_granularity": [(5, 2, 2.5, "01", 2, 1.0, 1.0, 2.0, 5.0)],
    "translation_coverage": [("raro", 1, 3, 3)],
    "order_features": [
        ("o1", 20, 2, 100.0, 1.0, 800, 1, 4.5),
        ("o2", 0, 2, 100.0, 1.0, 799, 3, 1.5),
        ("o3", D("199.99"), 0, 100.0, 1.0, 0, None, None),
        ("o4", D("0.01"), 0, 100.0, 1.0, D("50.01"), 2, 3.5),
    ],
    "segment_summary": [
        ("Can't Lose Them", 1, D("33.3"), 1599, 97, 310, 2),
        ("Potential Loyalist", 1, D("33.3"), 0, 0, 279, 1),
        ("Others", 1, D("33.3"), D("50.01"), 3, 0, 1),
    ],
    "rfm_monetary_grid": [
        (1, 0.0, 0.0, 0.0, 0.0, 1599.0),
        (3, 0.0, 0.0, 0.0, 0.0, 0.0),
        (5, 0.0, 0.0, 50.01, 0.0, 0.0),
    ],
    "rfm_segment_migration": [
        ("Can't Lose Them", "Can't Lose Them", 1, 1599),
        ("Others", "Potential Loyalist", 1, 0),
        ("New", "Others", 1, D("50.01")),
    ],
    "shoppers_gender_revenue": [
        ("F", D("20.01")),
        ("M", 40),
        (None, D("39.99")),
        ("X", None),
    ],
    "shoppers_age_revenue": [
        ("Young Adult", D("60.01")),
        ("Middle-aged", None),
        ("Senior", D("39.99")),
        (None, None),
    ],
    "shoppers_discount_high_spend": [(3, 20), (3, 20), (None, D("39.99"))],
    "shoppers_top_rated": [
        (None, None),
        ("Hat", D("3.01")),
        ("Cap", 3),
        ("Tie", 3),
        ("Bag", 1),
    ],
    "shoppers_shipping_spend": [("Standard", D("10.01")), ("Express", 20)],
    "shoppers_subscription_spend": [
        ("Yes", 2, D("10.01"), D("20.01")),
        ("No", 4, 20, 40),
        (None, 0, D("39.99"), D("39.99")),
        ("Maybe", 1, None, None),
    ],
    "shoppers_discount_rate": [
        ("Cap", 100),
        ("Tie", 100),
        ("Hat", 50),
        ("Bag", 0),
        ("Sock", 0),
    ],
    "shoppers_loyalty_tiers": [("New", 1), ("Returning", 4), ("Loyal", 3)],
    "shoppers_top_items": [
        (1, "Wear", "Hat", 2),
        (2, "Wear", "Tie", 2),
        (3, "Wear", "Bag", 1),
        (1, "Feet", "Sock", 1),
        (1, None, None, 1),
    ],
    "shoppers_repeat_subscription": [("No", 2), (None, 0)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    folder = write_tables(tmp_path_factory.mktemp("by_hand"), **TABLES)
    queries = catalog.queries()

    def run_query(name):
        return collect_rows(queries[name](spark.newSession(), folder))

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
