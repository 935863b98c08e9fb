"""Headline KPIs computed directly from the raw tables.

Unlike the dashboard views, these count every payment once and include orders without line items.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    when,
    xxhash64,
)

from marketloom.functions.dates import SECONDS_PER_DAY, seconds_between
from marketloom.functions.numeric import (
    money_sum,
    null_to_zero,
    percent,
    ratio,
    rounded_mean,
    rounded_ratio,
)
from marketloom.functions.orders import is_delivered, purchase_date, purchase_month
from marketloom.operators.calendar import (
    build_date_spine,
    growth_over_previous,
    explode_trailing_windows,
    trailing_sum,
)
from marketloom.operators.frames import combine_scalars
from marketloom.schemas import MONEY

ROLLING_DAYS = 30

# 2 ** 14 buckets give the HyperLogLog sketch a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def paid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders that have payments, with their total as ``paid`` (null if all are null)."""
    payment_totals = payments.groupBy("order_id").agg(
        money_sum("payment_value").alias("paid")
    )
    return orders.join(payment_totals, "order_id")


def total_revenue(payments: DataFrame) -> DataFrame:
    """Sum all cash collected, including payments with no matching order."""
    return payments.agg(money_sum("payment_value").alias("total_revenue"))


def total_orders(orders: DataFrame) -> DataFrame:
    """Count all orders, regardless of status."""
    return orders.agg(count("*").alias("total_orders"))


def average_order_value(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute mean cash revenue per order, excluding orders without a payment."""
    return paid_orders(orders, payments).agg(
        ratio(F.sum("paid"), count("*")).alias("aov")
    )


def active_customers(customers: DataFrame) -> DataFrame:
    """Count distinct customers by ``customer_unique_id``."""
    return customers.agg(count_distinct("customer_unique_id").alias("active_customers"))


def repeat_rate(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the percentage of buyers with more than one order."""
    order_counts = (
        orders.join(customers, "customer_id").groupBy("customer_unique_id").count()
    )
    n_repeat_buyers = count_if(col("count") > 1)
    return order_counts.agg(
        percent(n_repeat_buyers, count("*")).alias("repeat_rate_pct")
    )


def average_review_score(reviews: DataFrame) -> DataFrame:
    """Compute the mean score across all reviews."""
    return reviews.agg(rounded_mean("review_score").alias("avg_review_score"))


def delivery_performance(orders: DataFrame) -> DataFrame:
    """Compute on-time orders as a percentage of delivered orders, and mean delivery time in days.

    Compares timestamps, so an afternoon delivery on the estimated date counts as late.
    """
    delivered_at = col("order_delivered_customer_date")
    n_on_time = count_if(delivered_at <= col("order_estimated_delivery_date"))
    seconds = when(
        is_delivered(), seconds_between("order_purchase_timestamp", delivered_at)
    )
    mean_days = rounded_ratio(F.sum(seconds), count(seconds) * SECONDS_PER_DAY)
    return orders.agg(
        percent(n_on_time, count_if(is_delivered())).alias("on_time_pct"),
        mean_days.alias("avg_delivery_days"),
    )


def sales_scorecard(
    orders: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row with cash revenue, orders, average order value, customers and repeat rate."""
    return combine_scalars(
        total_revenue(payments),
        total_orders(orders),
        average_order_value(orders, payments),
        active_customers(customers),
        repeat_rate(orders, customers),
    )


def service_scorecard(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row with mean review score, on-time rate and mean delivery time."""
    return combine_scalars(average_review_score(reviews), delivery_performance(orders))


def monthly_active(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the exact count of distinct customers who ordered in each month."""
    return (
        orders.join(customers, "customer_id")
        .groupBy(purchase_month().alias("month"))
        .agg(count_distinct("customer_unique_id").alias("mac"))
        .orderBy(asc_nulls_last("month"))
    )


def monthly_payment_growth(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute cash revenue by purchase month and its growth over the last month with payments."""
    return (
        paid_orders(orders, payments)
        .groupBy(purchase_month().alias("month"))
        .agg(money_sum("paid").alias("revenue"))
        .withColumn("mom_growth_pct", growth_over_previous("revenue", "month"))
    )


def rolling_revenue(
    orders: DataFrame, payments: DataFrame, days: int = ROLLING_DAYS
) -> DataFrame:
    """Sum cash revenue over the trailing ``days`` for each calendar day; null if there is none."""
    daily = (
        paid_orders(orders, payments)
        .groupBy(purchase_date().alias("d"))
        .agg(F.sum("paid").alias("paid"))
    )
    rolling = (
        trailing_sum("paid", "d", days).cast(MONEY).alias(f"rolling_{days}d_revenue")
    )
    return (
        build_date_spine(orders, purchase_date(), "d")
        .join(daily, "d", "left")
        .select("d", rolling)
    )


def rolling_active_customers(
    orders: DataFrame, customers: DataFrame, days: int = ROLLING_DAYS
) -> DataFrame:
    """Count orders and estimate distinct buyers over the trailing ``days`` for each calendar day.

    Builds one HyperLogLog sketch per day and merges them per window to avoid rescanning orders.
    """
    daily = (
        orders.join(customers, "customer_id")
        .filter(col("customer_unique_id").isNotNull())
        .groupBy(purchase_date().alias("d"))
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg(xxhash64("customer_unique_id"), HLL_LG_CONFIG_K).alias(
                "buyers"
            ),
        )
    )
    rolling_totals = (
        explode_trailing_windows(daily, "d", days)
        .groupBy("d")
        .agg(
            F.sum("orders").alias("orders"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers"),
        )
    )
    return (
        build_date_spine(orders, purchase_date(), "d")
        .join(rolling_totals, "d", "left")
        .select(
            "d",
            null_to_zero("orders").alias("n_orders"),
            null_to_zero(least("buyers", "orders")).alias("approx_active_customers"),
        )
    )
