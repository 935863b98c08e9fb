"""Test sketch-based approximate reports against exact results."""

import math

import pytest

from marketloom import catalog
from marketloom.audit.queries import approx_column_profile
from marketloom.reports.queries import (
    approx_order_value_percentiles,
    approx_rolling_active_customers,
)
from tests.support import data_folder, connect_duckdb


@pytest.fixture(params=["sample", "messy"])
def folder(request, messy):
    return messy if request.param == "messy" else data_folder("sf0.1")


def query_duckdb(folder, sql):
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    profile = query_duckdb(folder, catalog.sql_definitions()["column_profile"])
    expected = {(row[0], row[1]): (row[3], row[4], row[6]) for row in profile}
    estimates = approx_column_profile(spark, folder).collect()
    assert len(estimates) == len(expected)
    for table, column, n_non_null, n_null, estimate in estimates:
        assert (n_non_null, n_null) == expected[table, column][:2]
        assert estimate == pytest.approx(expected[table, column][2], rel=0.03)
        assert estimate <= n_non_null


def test_approx_order_value_percentiles_are_within_tolerance(spark, folder):
    sql = """
        SELECT customer_state, list(total ORDER BY total)
        FROM (SELECT order_id, sum(price) AS total FROM order_items GROUP BY ALL)
        JOIN market_orders USING (order_id) JOIN customers USING (customer_id)
        WHERE total IS NOT NULL GROUP BY ALL"""
    expected = dict(query_duckdb(folder, sql))
    estimates = approx_order_value_percentiles(spark, folder).collect()
    assert len(estimates) == len(expected)
    for state, n, *percentiles in estimates:
        values = expected[state]
        assert n == len(values)
        for probability, estimate in zip((0.5, 0.9), percentiles):
            min_rank, max_rank = (
                math.ceil((probability + error) * n) for error in (-0.001, 0.001)
            )
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_rolling_active_customers_are_within_tolerance(spark, folder):
    sql = f"""
        SELECT date_id, count(customer_unique_id), count(DISTINCT customer_unique_id)
        FROM ({catalog.sql_definitions()["dim_date"]})
        LEFT JOIN (SELECT * FROM market_orders JOIN customers USING (customer_id))
            ON order_purchase_timestamp::DATE BETWEEN date_id - 29 AND date_id
        GROUP BY ALL ORDER BY ALL"""
    estimates = sorted(approx_rolling_active_customers(spark, folder).collect())
    for actual, (day, n_orders, n_customers) in zip(
        estimates, query_duckdb(folder, sql), strict=True
    ):
        assert tuple(actual) == (day, n_orders, pytest.approx(n_customers, rel=0.04))
