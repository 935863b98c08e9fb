"""Delivery performance by seller, category, destination and shipping lane.

On-time status compares calendar dates, so any time on the estimated delivery date is on time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    desc_nulls_first,
    when,
)

from marketloom.audit.quality import valid_deliveries
from marketloom.functions.dates import to_calendar_date
from marketloom.functions.geo import great_circle_km
from marketloom.functions.numeric import (
    money_sum,
    null_to_zero,
    ratio,
    rounded_mean,
    rounded_percent,
    rounded_ratio,
)
from marketloom.functions.orders import is_delivered
from marketloom.warehouse.dimensions import ZIP
from marketloom.warehouse.fact import mean_review_scores
from marketloom.warehouse.star import Star

_DELIVERY_COLUMNS = (
    "order_status",
    "delivered_customer_date",
    "order_estimated_delivery_date",
)


def seller_state_on_time(star: Star) -> DataFrame:
    """Compute the on-time rate of delivered line items by seller state."""
    per_seller = (
        star.fact("seller_id", *_DELIVERY_COLUMNS)
        .filter(_is_delivered_with_date())
        .groupBy("seller_id")
        .agg(count("*").alias("arrived"), count_if(_is_on_time()).alias("on_time"))
    )
    return (
        star.with_seller(per_seller)
        .groupBy("seller_state")
        .agg(
            F.sum("arrived").alias("n_deliveries"), F.sum("on_time").alias("n_on_time")
        )
        .withColumn(
            "on_time_delivery_pct", rounded_percent("n_on_time", "n_deliveries")
        )
        .orderBy(desc("on_time_delivery_pct"), "seller_state")
    )


def category_delivery_time(star: Star) -> DataFrame:
    """Average the calendar days from purchase to delivery of delivered line items, by category."""
    days = datediff("delivered_customer_date", "date_id")
    per_product = (
        star.fact("product_id", "order_status", "date_id", "delivered_customer_date")
        .filter(_is_delivered_with_date())
        .groupBy("product_id")
        .agg(
            count("*").alias("lines"),
            F.sum(days).alias("days"),
            count(days).alias("dated"),
        )
    )
    return (
        star.with_category(per_product)
        .groupBy("category")
        .agg(
            F.sum("lines").alias("n_items"),
            rounded_ratio(F.sum("days"), F.sum("dated")).alias("avg_delivery_days"),
        )
        .orderBy(desc_nulls_first("avg_delivery_days"), "category")
    )


def seller_scorecard(star: Star) -> DataFrame:
    """Aggregate line items by seller: items, orders, item revenue, on-time rate and mean review."""
    n_delivered = count_if(_is_delivered_with_date())
    n_on_time = count_if(_is_delivered_with_date() & _is_on_time())
    per_seller = (
        star.fact("seller_id", "order_id", "price", "review_score", *_DELIVERY_COLUMNS)
        .groupBy("seller_id")
        .agg(
            count("*").alias("n_items"),
            count_distinct("order_id").alias("n_orders"),
            money_sum("price").alias("revenue"),
            n_delivered.alias("n_deliveries"),
            rounded_percent(n_on_time, n_delivered).alias("on_time_pct"),
            rounded_mean("review_score").alias("avg_review"),
        )
    )
    return star.with_seller(per_seller).select(
        "seller_id", "seller_state", *per_seller.columns[1:]
    )


def reviewed_deliveries(
    orders: DataFrame, customers: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return valid deliveries to known customers, with each order's mean review score, if any."""
    scored = valid_deliveries(orders).join(
        mean_review_scores(reviews), "order_id", "left"
    )
    return scored.join(customers.select("customer_id", "customer_state"), "customer_id")


def delay_and_reviews(
    orders: DataFrame, customers: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compare delivery time and review score for late and on-time orders, by customer state."""
    is_late = to_calendar_date("order_delivered_customer_date") > to_calendar_date(
        "order_estimated_delivery_date"
    )
    return (
        reviewed_deliveries(orders, customers, reviews)
        .filter(col("order_estimated_delivery_date").isNotNull())
        .groupBy("customer_state", is_late.alias("is_late"))
        .agg(
            count("*").alias("n_orders"),
            avg("delivery_days").alias("avg_delivery_days"),
            count("review_score").alias("n_reviewed"),
            avg("review_score").alias("avg_review_score"),
        )
    )


def with_shipping_distance(shipments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add ``distance_km`` between the centroids of the seller's and the customer's zip prefix."""
    geocoded = shipments
    for role in ("seller", "customer"):
        coordinates = centroids.select(
            col(ZIP).alias(f"{role}_zip_code_prefix"),
            col("geolocation_lat").alias(f"{role}_lat"),
            col("geolocation_lng").alias(f"{role}_lng"),
        )
        geocoded = geocoded.join(coordinates, f"{role}_zip_code_prefix", "left")
    distance = great_circle_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    return geocoded.select(*shipments.columns, distance.alias("distance_km"))


def freight_by_lane(star: Star) -> DataFrame:
    """Compute mean distance and freight per line item, by seller state and customer state."""
    lane_cols = ("seller_state", "customer_state")
    line_items = star.fact("seller_id", "customer_id", "freight_value")
    # Pre-aggregate by zip prefix pair so the distance is computed only once per route.
    routes = (
        star.with_customer(star.with_seller(line_items))
        .groupBy(*lane_cols, "seller_zip_code_prefix", "customer_zip_code_prefix")
        .agg(
            count("*").alias("lines"),
            F.sum("freight_value").alias("freight"),
            count("freight_value").alias("charged"),
        )
    )
    n_located = F.sum(when(col("distance_km").isNotNull(), col("lines")))
    return (
        with_shipping_distance(routes, star.centroids())
        .groupBy(*lane_cols)
        .agg(
            F.sum("lines").alias("n_items"),
            null_to_zero(n_located).alias("n_located"),
            ratio(F.sum(col("distance_km") * col("lines")), n_located).alias(
                "avg_distance_km"
            ),
            ratio(F.sum("freight"), F.sum("charged")).alias("avg_freight"),
        )
    )


def _is_delivered_with_date() -> Column:
    return is_delivered() & col("delivered_customer_date").isNotNull()


def _is_on_time() -> Column:
    return col("delivered_customer_date") <= col("order_estimated_delivery_date")
