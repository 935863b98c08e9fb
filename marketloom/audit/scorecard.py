"""Audit scorecard with the number of records checked and flagged by each check."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from marketloom.functions.orders import (
    MAX_DELIVERY_DAYS,
    MIN_DELIVERY_DAYS,
    delivery_days,
    is_delivered,
)
from marketloom.operators.frames import aggregate_rows, union_all
from marketloom.warehouse.dimensions import ZIP

KEYED_TABLES = ("market_orders", "customers", "order_items")


def audit_scorecard(orders: DataFrame, reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return eight ``check_name, n_checked, n_flagged`` rows, using the stored audit reports."""
    row_count = count("*")
    delivered_count = count_if(is_delivered())
    days = when(is_delivered(), delivery_days())
    key_report = reports["key_uniqueness"].filter(col("table_name").isin(*KEYED_TABLES))
    comment_counts = _profile_counts("order_reviews", "review_comment_message")
    zip_counts = _profile_counts("geolocation", ZIP)
    category_counts = _profile_counts("products", "product_category_name")
    untranslated_count = reports["translation_coverage"].agg(row_count).scalar()
    return union_all(
        [
            _aggregate_checks(
                orders,
                null_delivery_date=(
                    row_count,
                    row_count - count("order_delivered_customer_date"),
                ),
                negative_delivery=(delivered_count, count_if(days < MIN_DELIVERY_DAYS)),
                long_delivery=(delivered_count, count_if(days > MAX_DELIVERY_DAYS)),
            ),
            _aggregate_checks(
                reports["column_profile"],
                null_comment=(
                    comment_counts["non_null"] + comment_counts["nulls"],
                    comment_counts["nulls"],
                ),
                extra_zip_points=(
                    zip_counts["non_null"],
                    zip_counts["non_null"] - zip_counts["n_unique"],
                ),
                untranslated_category=(category_counts["n_unique"], untranslated_count),
            ),
            _aggregate_checks(
                key_report, duplicate_keys=(F.sum("n_rows"), F.sum("duplicates"))
            ),
            _aggregate_checks(
                reports["reconciliation_summary"],
                payment_mismatch=(F.sum("orders_compared"), F.sum("mismatched")),
            ),
        ]
    )


def _profile_counts(table: str, column: str) -> dict[str, Column]:
    """Return aggregate expressions that extract one column's counts from a column profile."""
    is_target = (col("table_name") == table) & (col("column_name") == column)
    return {
        name: F.max(when(is_target, col(name)))
        for name in ("non_null", "nulls", "n_unique")
    }


def _aggregate_checks(df: DataFrame, **checks: tuple[Column, Column]) -> DataFrame:
    rows: list[Mapping[str, Column]] = [
        {"check_name": lit(name), "n_checked": checked, "n_flagged": flagged}
        for name, (checked, flagged) in checks.items()
    ]
    return aggregate_rows(df, rows)
