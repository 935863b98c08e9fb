"""The order-line fact table: each line with its order's customer, dates, payment and review.

Payments and reviews are aggregated to one row per order before the join to avoid fan-out. The
trade-off is that every line repeats its order's full payment total.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, floor

from marketloom.functions.dates import to_calendar_date
from marketloom.functions.numeric import money_sum_or_zero
from marketloom.functions.orders import purchase_date
from marketloom.operators.statistics import most_frequent
from marketloom.schemas import ORDER_PAYMENTS, ORDERS, require_columns
from marketloom.sources.raw import RawTables

HEADER_COLUMNS = (
    "customer_id",
    "date_id",
    "order_status",
    "delivered_customer_date",
    "order_estimated_delivery_date",
)

# Maximum number of lines from one order that can share a join key.
LINES_PER_BLOCK = 10_000


def order_headers(orders: DataFrame) -> DataFrame:
    """Select the order attributes used by the fact table: customer, status and dates."""
    require_columns(orders, ORDERS)
    return orders.select(
        "order_id",
        "customer_id",
        purchase_date().alias("date_id"),
        "order_status",
        to_calendar_date("order_delivered_customer_date").alias(
            "delivered_customer_date"
        ),
        to_calendar_date("order_estimated_delivery_date").alias(
            "order_estimated_delivery_date"
        ),
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Return each order's total paid (0 if all values are null) and maximum installment count."""
    require_columns(payments, ["order_id", "payment_value", "payment_installments"])
    return _drop_null_order_ids(payments).groupBy("order_id").agg(*_payment_aggs())


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Return :func:`payment_totals` plus each order's most frequent payment type."""
    require_columns(payments, ORDER_PAYMENTS)
    totals_by_type = (
        _drop_null_order_ids(payments)
        .groupBy("order_id", "payment_type")
        .agg(count("*").alias("n"), *_payment_aggs())
    )
    total_value, max_installments = _payment_aggs()
    most_frequent_type = most_frequent("payment_type", "n").alias("payment_type")
    return totals_by_type.groupBy("order_id").agg(
        total_value, most_frequent_type, max_installments
    )


def mean_review_scores(reviews: DataFrame) -> DataFrame:
    """Return each order's unrounded mean review score."""
    require_columns(reviews, ["order_id", "review_score"])
    reviews_by_order = _drop_null_order_ids(reviews).groupBy("order_id")
    return reviews_by_order.agg(avg("review_score").alias("review_score"))


def reviews_per_order(reviews: DataFrame) -> DataFrame:
    """Return each order's mean review score as an integer, rounding half to even."""
    rounded_score = bround("review_score").cast("int")
    return mean_review_scores(reviews).withColumn("review_score", rounded_score)


def order_attributes(raw: RawTables, columns: Collection[str]) -> list[DataFrame]:
    """Return the order-grain tables that supply the requested fact columns."""
    requested_cols, tables = set(columns), []
    if requested_cols & set(HEADER_COLUMNS):
        tables.append(order_headers(raw["market_orders"]))
    if "payment_type" in requested_cols:
        tables.append(payments_per_order(raw["order_payments"]))
    elif requested_cols & {"payment_value", "payment_installments"}:
        tables.append(payment_totals(raw["order_payments"]))
    if "review_score" in requested_cols:
        tables.append(reviews_per_order(raw["order_reviews"]))
    return tables


def join_by_order(
    rows: DataFrame, order_dfs: Sequence[DataFrame], how: str = "left"
) -> DataFrame:
    """Join several tables on ``order_id``; all of the joins share one shuffle of ``rows``."""
    return reduce(lambda acc, df: acc.join(df, "order_id", how), order_dfs, rows)


def join_to_lines(
    lines: DataFrame, order_dfs: Sequence[DataFrame], how: str = "left"
) -> DataFrame:
    """Apply :func:`join_by_order` to order lines, salting very large orders to avoid skew.

    Line numbers are unique within an order, so only orders with line numbers outside the first
    block can be large. Parquet column statistics detect these without scanning the data. Such
    lines are salted with their block number: order attributes are joined once per block, and the
    lines are then joined on order and block.
    """
    if not order_dfs:
        return lines
    line_number = col("order_item_id")
    is_overflow = (line_number < 0) | (line_number >= LINES_PER_BLOCK)
    overflow_df = lines.filter(is_overflow)
    if overflow_df.isEmpty():
        return join_by_order(lines, order_dfs, how)

    unsalted_df = join_by_order(
        lines.filter(line_number.isNull() | ~is_overflow), order_dfs, how
    )
    salted_df = overflow_df.withColumn("_block", floor(line_number / LINES_PER_BLOCK))
    blocks = join_by_order(
        salted_df.select("order_id", "_block").distinct(), order_dfs, how
    )
    return unsalted_df.unionByName(
        salted_df.join(blocks, ["order_id", "_block"], how).drop("_block")
    )


def _drop_null_order_ids(rows: DataFrame) -> DataFrame:
    return rows.filter(col("order_id").isNotNull())


def _payment_aggs() -> tuple[Column, Column]:
    return (
        money_sum_or_zero("payment_value").alias("payment_value"),
        F.max("payment_installments").alias("payment_installments"),
    )
