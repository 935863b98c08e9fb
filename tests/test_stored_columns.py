"""Tests that queries use a table's actual columns rather than its declared schema."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketloom import catalog
from marketloom.plans.cleaning_run import clean_and_profile
from marketloom.warehouse.star import FACT_TABLE, DerivedStar
from tests.support import assert_same_rows, collect_rows, write_tables

QUERIES = catalog.queries()


def write_modified_raw_tables(tmp_path, table_name, transform):
    """Write empty raw tables, apply `transform` to one of them, and return their directory."""
    path = Path(write_tables(tmp_path / "raw"), f"{table_name}.parquet")
    pq.write_table(transform(pq.read_table(path)), path)
    return str(path.parent)


@pytest.mark.parametrize(
    "query, table, column",
    [
        ("rfm_metrics_at_snapshot", "order_payments", "payment_value"),
        ("rfm_metrics_at_snapshot", "market_orders", "order_purchase_timestamp"),
        ("duplicate_ids", "order_reviews", "order_id"),
        ("top_categories", "order_items", "price"),
    ],
)
def test_query_error_names_missing_column(spark, tmp_path, query, table, column):
    raw_dir = write_modified_raw_tables(
        tmp_path, table, lambda data: data.drop_columns(column)
    )
    with pytest.raises(KeyError, match=column):
        QUERIES[query](spark, raw_dir)


def test_derived_star_detects_missing_source_column(spark, tmp_path):
    raw_dir = write_modified_raw_tables(
        tmp_path, "order_reviews", lambda data: data.drop_columns("review_score")
    )
    star = DerivedStar.from_parquet(spark, raw_dir)
    star.require(FACT_TABLE, "price")
    with pytest.raises(KeyError, match="review_score"):
        star.require(FACT_TABLE, "review_score")


@pytest.mark.parametrize(
    "query", ["column_profile", "approx_column_profile", "null_ranking"]
)
def test_profiles_include_undeclared_column(spark, tmp_path, query):
    sellers = pa.table({"Seller Id": ["a", "b"], "Channel": ["web", None]})
    profile_df = QUERIES[query](
        spark, write_modified_raw_tables(tmp_path, "sellers", lambda _: sellers)
    )
    channel_df = profile_df.filter("column_name = 'channel'").select(
        "table_name", "non_null", "nulls"
    )
    assert collect_rows(channel_df) == [("sellers", 1, 1)]


def test_snapshot_preserves_values_when_normalizing_column_names(
    spark, tmp_path, caplog
):
    reviews = pa.table({"Review Score": [4], "Asked Date": [" 2024-01-02\xa0"]})
    raw_dir = write_modified_raw_tables(tmp_path, "order_reviews", lambda _: reviews)
    (row,) = QUERIES["clean_table_snapshot"](spark, raw_dir).collect()
    assert row.asDict() == {"review_score": 4, "asked_date": "2024-01-02"}
    assert "'Review Score' is renamed to 'review_score'" in caplog.text


def test_cleaning_parses_order_timestamps(spark, tmp_path, store):
    booking_dates = ["2024-01-02", " 2024-03-04 05:06:07", "2024-02-30", "pending"]
    orders = pa.table(
        {"Order Id": ["a", "a ", "A", " "], "Booking Date": booking_dates}
    )
    raw_dir = write_modified_raw_tables(tmp_path, "market_orders", lambda _: orders)
    min_ts = datetime(2024, 1, 2)
    max_ts = datetime(2024, 3, 4, 5, 6, 7)
    snapshot_df = QUERIES["clean_table_snapshot"](spark, raw_dir, table="market_orders")
    assert collect_rows(snapshot_df) == [
        ("a", min_ts),
        ("a", max_ts),
        ("A", None),
        ("", None),
    ]
    assert_same_rows(
        collect_rows(clean_and_profile(raw_dir, store, ["market_orders"])),
        [
            ("market_orders", "order_id", "text", 4, 0, 3, None, None),
            ("market_orders", "booking_date", "time", 2, 2, 2, min_ts, max_ts),
        ],
    )
