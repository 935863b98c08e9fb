"""Profiles and data-quality reports over a directory of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.audit import exploration, quality, reconciliation
from marketloom.audit.exploration import ORDER_FEATURES
from marketloom.operators import keys, profiling
from marketloom.operators.outliers import flag_outliers
from marketloom.operators.statistics import correlations, describe
from marketloom.schemas import LINE_KEY
from marketloom.sources.raw import RawTables
from marketloom.sources.scratch import materialize
from marketloom.sources.store import TableStore


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, column and missing value counts for each marketplace table."""
    return profiling.table_summary(
        RawTables.from_parquet(spark, data_dir).marketplace()
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and distinct counts for every column, ranked by null rate."""
    tables = RawTables.from_parquet(spark, data_dir).marketplace()
    return profiling.rank_by_nulls(profiling.column_profile(tables))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column in a single scan, using approximate distinct counts."""
    tables = RawTables.from_parquet(spark, data_dir).marketplace()
    profile = profiling.column_profile(tables, approximate=True)
    return profile.drop("dtype").withColumnRenamed("n_unique", "approx_unique")


def null_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 columns with the highest null rate."""
    return profiling.null_ranking(RawTables.from_parquet(spark, data_dir).marketplace())


def purchase_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase date range of the orders."""
    return exploration.purchase_date_range(
        RawTables.from_parquet(spark, data_dir)["market_orders"]
    )


def money_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for payments, prices and freight."""
    raw = RawTables.from_parquet(spark, data_dir)
    return exploration.money_describe(raw["order_items"], raw["order_payments"])


def money_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 60-bin histograms of payments, log payments, prices and freight."""
    raw = RawTables.from_parquet(spark, data_dir)
    return exploration.money_histograms(raw["order_items"], raw["order_payments"])


def money_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics, fences and outlier counts for payments, prices and freight."""
    raw = RawTables.from_parquet(spark, data_dir)
    return exploration.money_outliers(raw["order_items"], raw["order_payments"])


def price_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines, flagging prices outside the IQR fences."""
    items = RawTables.from_parquet(spark, data_dir)["order_items"]
    return flag_outliers(items.select(*LINE_KEY, "price"), "price")


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequency tables for review scores, order statuses and payment types."""
    raw = RawTables.from_parquet(spark, data_dir)
    return exploration.value_distributions(
        raw["order_reviews"], raw["market_orders"], raw["order_payments"]
    )


def top_categories_by_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 product categories by order line count."""
    raw = RawTables.from_parquet(spark, data_dir)
    return exploration.top_categories_by_items(
        raw["order_items"], raw["products"], raw["category_translation"]
    )


def top_customer_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 states by customer record count."""
    return exploration.top_customer_states(
        RawTables.from_parquet(spark, data_dir)["customers"]
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and revenue per full month, flagging the month with the most orders."""
    raw = RawTables.from_parquet(spark, data_dir)
    return exploration.monthly_trend(raw["market_orders"], raw["order_payments"])


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with price, freight, size, payment and review features."""
    raw = RawTables.from_parquet(spark, data_dir)
    return exploration.order_features(
        raw["order_items"], raw["products"], raw["order_payments"], raw["order_reviews"]
    )


def order_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the order features."""
    return correlations(order_features(spark, data_dir), ORDER_FEATURES)


def order_features_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the order features."""
    features = materialize(order_features(spark, data_dir).select(*ORDER_FEATURES))
    return describe(features).drop("nulls").withColumnRenamed("column_name", "feature")


def null_delivery_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with a null delivery timestamp, grouped by status."""
    return quality.null_delivery_by_status(
        RawTables.from_parquet(spark, data_dir)["market_orders"]
    )


def comment_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reviews with and without a comment."""
    return quality.comment_presence(
        RawTables.from_parquet(spark, data_dir)["order_reviews"]
    )


def duplicate_ids(
    spark: SparkSession,
    data_dir: str,
    table: str = "order_reviews",
    key: str = "order_id",
) -> DataFrame:
    """Return duplicate values of an expected primary key and log a few as a warning."""
    df = RawTables.from_parquet(spark, data_dir)[table]
    duplicates = materialize(keys.duplicate_keys(df, key))
    keys.warn_of_duplicates(duplicates)
    return duplicates


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each table is unique on its join key."""
    return quality.key_uniqueness(RawTables.from_parquet(spark, data_dir))


def join_fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which left joins between raw tables would fan out, and by how much."""
    return quality.lookup_fanout(RawTables.from_parquet(spark, data_dir))


def geo_granularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize points per zip prefix, with the densest prefix's bounding box."""
    return quality.geo_granularity(
        RawTables.from_parquet(spark, data_dir)["geolocation"]
    )


def translation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product categories that have no translation."""
    raw = RawTables.from_parquet(spark, data_dir)
    return quality.translation_coverage(raw["products"], raw["category_translation"])


def delivery_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders delivered before their purchase time or more than 90 days after it."""
    return quality.delivery_anomalies(
        RawTables.from_parquet(spark, data_dir)["market_orders"]
    )


def delivery_anomaly_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five example orders for each delivery anomaly type."""
    orders = RawTables.from_parquet(spark, data_dir)["market_orders"]
    return quality.delivery_anomaly_examples(orders)


def orders_valid_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a snapshot of orders with valid delivery times for service-level analysis."""
    orders = RawTables.from_parquet(spark, data_dir)["market_orders"]
    return quality.save_valid_deliveries(orders, TableStore(spark, output_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's payments with its line totals, flagging discrepancies over 10%."""
    raw = RawTables.from_parquet(spark, data_dir)
    return reconciliation.reconcile(raw["order_items"], raw["order_payments"])


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize discrepancies between payments and line totals across all orders."""
    discrepancies = payment_reconciliation(spark, data_dir).select(
        "discrepancy", "is_mismatch"
    )
    return reconciliation.summarize_gaps(materialize(discrepancies))


def reconciliation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of percentage discrepancies between payments and line totals."""
    discrepancies = payment_reconciliation(spark, data_dir).select("discrepancy_pct")
    return reconciliation.gap_histogram(materialize(discrepancies))
