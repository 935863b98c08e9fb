"""Data-quality checks for nulls, duplicate keys, delivery anomalies and lookup coverage."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from marketloom.functions.numeric import (
    null_to_zero,
    percent,
    ratio,
    rounded_mean,
    rounded_percent,
)
from marketloom.functions.orders import (
    MAX_DELIVERY_DAYS,
    MIN_DELIVERY_DAYS,
    delivery_days,
    is_delivered,
)
from marketloom.operators.cleaning import replace_nan_with_null
from marketloom.operators.frames import union_all, with_scalars
from marketloom.operators.keys import join_fanout, key_name, uniqueness
from marketloom.operators.ranking import top_n_per_group
from marketloom.operators.statistics import grand_total
from marketloom.schemas import LINE_KEY
from marketloom.sources.raw import RawTables
from marketloom.sources.store import TableStore
from marketloom.warehouse.dimensions import ZIP

logger = logging.getLogger(__name__)

VALID_DELIVERIES = "orders_valid_delivery"

JOIN_KEYS = {
    "market_orders": ("order_id",),
    "customers": ("customer_id",),
    "order_items": LINE_KEY,
    "order_payments": ("order_id",),
    "order_reviews": ("order_id",),
}

# Joins an analyst is likely to write, as (left table, right table, left key, right key).
LOOKUPS = (
    ("order_items", "market_orders", "order_id", "order_id"),
    ("order_items", "order_payments", "order_id", "order_id"),
    ("order_items", "order_reviews", "order_id", "order_id"),
    (
        "products",
        "category_translation",
        "product_category_name",
        "product_category_name",
    ),
    ("customers", "geolocation", "customer_zip_code_prefix", ZIP),
)


def null_delivery_by_status(orders: DataFrame) -> DataFrame:
    """Count orders with a null delivery timestamp, grouped by status."""
    is_delivery_null = col("order_delivered_customer_date").isNull()
    return (
        orders.filter(is_delivery_null & col("order_status").isNotNull())
        .groupBy("order_status")
        .agg(count("*").alias("n_orders"))
        .orderBy(desc("n_orders"), "order_status")
    )


def comment_presence(reviews: DataFrame) -> DataFrame:
    """Return the count, percentage and mean score of reviews with and without a comment."""
    return (
        reviews.groupBy(col("review_comment_message").isNotNull().alias("has_comment"))
        .agg(
            count("*").alias("n_reviews"),
            rounded_mean("review_score", half_even=True).alias("avg_review_score"),
        )
        .withColumn("pct_of_reviews", percent("n_reviews", grand_total("n_reviews")))
        .select("has_comment", "n_reviews", "pct_of_reviews", "avg_review_score")
    )


def key_uniqueness(raw: RawTables, profile: DataFrame | None = None) -> DataFrame:
    """Check whether each table is unique on its join key.

    Pass a stored, exact column ``profile`` to avoid recounting rows and single-column keys.
    """

    def check_table(table: str, key: Sequence[str]) -> DataFrame:
        table_profile = (
            None if profile is None else profile.filter(col("table_name") == table)
        )
        return uniqueness(raw[table], *key, profile=table_profile).select(
            lit(table).alias("table_name"), lit(key_name(key)).alias("key_name"), "*"
        )

    return union_all(check_table(table, key) for table, key in JOIN_KEYS.items())


def lookup_fanout(raw: RawTables) -> DataFrame:
    """Report how many rows a plain left join would produce for each entry in :data:`LOOKUPS`."""
    return union_all(
        join_fanout(raw[left], raw[right], left_key, right_key).select(
            lit(left).alias("left_table"), lit(right).alias("right_table"), "*"
        )
        for left, right, left_key, right_key in LOOKUPS
    )


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Return orders with status 'delivered', adding a fractional ``delivery_days`` column."""
    return orders.filter(is_delivered()).withColumn("delivery_days", delivery_days())


def valid_deliveries(
    orders: DataFrame,
    min_days: float = MIN_DELIVERY_DAYS,
    max_days: float = MAX_DELIVERY_DAYS,
) -> DataFrame:
    """Return delivered orders whose delivery time is non-null and within the inclusive bounds."""
    return delivered_orders(orders).filter(
        col("delivery_days").between(min_days, max_days)
    )


def save_valid_deliveries(orders: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite the :func:`valid_deliveries` snapshot, log its row count, and read it back."""
    observation = Observation()
    delivered = orders.filter(is_delivered()).observe(
        observation, count("*").alias("delivered")
    )
    valid_orders = valid_deliveries(delivered)
    rows_written = store.write(VALID_DELIVERIES, valid_orders)
    logger.info(
        "kept %d of %d delivered orders", rows_written, observation.get["delivered"]
    )
    return store.read(VALID_DELIVERIES, dict(valid_orders.dtypes))


def delivery_anomalies(
    orders: DataFrame,
    min_days: float = MIN_DELIVERY_DAYS,
    max_days: float = MAX_DELIVERY_DAYS,
) -> DataFrame:
    """Return delivered orders with out-of-range delivery times and each anomaly type's frequency."""
    days = col("delivery_days")
    too_short = days < min_days
    too_long = days > max_days
    delivered = delivered_orders(orders)
    totals = delivered.agg(
        count("*").alias("n_delivered"),
        count_if(too_short).alias("n_short"),
        count_if(too_long).alias("n_long"),
    )
    anomaly_count = when(too_short, col("n_short")).otherwise(col("n_long"))
    return with_scalars(delivered.filter(too_short | too_long), totals).select(
        "order_id",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "delivery_days",
        when(too_short, "negative").otherwise("too_long").alias("anomaly"),
        anomaly_count.alias("anomaly_count"),
        rounded_percent(anomaly_count, "n_delivered", 3, half_even=True).alias(
            "pct_of_delivered"
        ),
    )


def delivery_anomaly_examples(orders: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` orders by ``order_id`` for each anomaly type, for manual review."""
    anomalies = delivery_anomalies(orders).drop("anomaly_count", "pct_of_delivered")
    return top_n_per_group(anomalies, ["anomaly"], [asc("order_id")], n).drop("rank")


def geo_granularity(geolocation: DataFrame) -> DataFrame:
    """Return a one-row summary of points per zip prefix, with the densest prefix's bounding box."""
    zip_stats = (
        replace_nan_with_null(geolocation)
        .groupBy(col(ZIP).alias("densest_zip"))
        .agg(
            count("*").alias("max_rows_per_zip"),
            F.min("geolocation_lat").alias("lat_min"),
            F.max("geolocation_lat").alias("lat_max"),
            F.min("geolocation_lng").alias("lng_min"),
            F.max("geolocation_lng").alias("lng_max"),
        )
    )
    zip_prefix = col("densest_zip")
    point_count = col("max_rows_per_zip")
    densest = F.min(
        when(zip_prefix.isNotNull(), struct(-point_count, *zip_stats.columns))
    )
    return zip_stats.agg(
        null_to_zero(F.sum(point_count)).alias("n_rows"),
        count(zip_prefix).alias("n_zips"),
        ratio(F.sum(point_count), count(zip_prefix)).alias("mean_rows_per_zip"),
        *(densest[name].alias(name) for name in zip_stats.columns),
    )


def categories_in_use(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Return each source category in ``products`` with its product count and ``is_translated``."""
    join_key = "product_category_name"
    translated = (
        translation.select(join_key).distinct().withColumn("is_translated", lit(True))
    )
    return (
        products.filter(col(join_key).isNotNull())
        .groupBy(join_key)
        .agg(count("*").alias("n_products"))
        .join(translated, join_key, "left")
        .fillna({"is_translated": False})
    )


def translation_coverage(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Return untranslated categories, with the distinct category counts of both tables."""
    category_count = count_distinct("product_category_name")
    untranslated = categories_in_use(products, translation).filter(
        ~col("is_translated")
    )
    with_counts = with_scalars(
        untranslated, products.agg(category_count.alias("n_categories"))
    )
    with_counts = with_scalars(
        with_counts, translation.agg(category_count.alias("n_translations"))
    )
    return with_counts.drop("is_translated")
