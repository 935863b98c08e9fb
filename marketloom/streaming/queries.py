"""Run the streaming jobs over the files available in a directory of raw Parquet tables.

When rerun with the same ``output_dir``, a job processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from marketloom.sources.raw import RawTables
from marketloom.sources.store import TableStore
from marketloom.streaming import jobs
from marketloom.streaming.runner import read_stream


def stream_fact_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming order lines into the fact table and return a monthly summary."""
    lines = read_stream(spark, data_dir, "order_items")
    raw = RawTables.from_parquet(spark, data_dir)
    return jobs.lines_by_month(
        jobs.append_lines(lines, raw, TableStore(spark, output_dir)).read()
    )


def stream_order_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest version of each order in the update stream."""
    updates = read_stream(spark, data_dir, "order_updates")
    return jobs.track_order_state(updates, TableStore(spark, output_dir)).read()


def stream_rolling_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return rolling 30-day revenue from the payment stream."""
    payments = read_stream(spark, data_dir, "order_payments")
    orders = RawTables.from_parquet(spark, data_dir)["market_orders"]
    return jobs.track_rolling_revenue(
        payments, orders, TableStore(spark, output_dir)
    ).read()


def stream_monthly_active(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return monthly order and distinct buyer counts from the order stream."""
    orders = read_stream(spark, data_dir, "market_orders")
    customers = RawTables.from_parquet(spark, data_dir)["customers"]
    monthly = jobs.track_monthly_active(
        orders, customers, TableStore(spark, output_dir)
    )
    return monthly.read().drop(jobs.BATCH)


def stream_payment_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each order's lines with its payments, regardless of which arrive first."""
    lines = read_stream(spark, data_dir, "order_items")
    payments = read_stream(spark, data_dir, "order_payments")
    return jobs.track_reconciliation(
        lines, payments, TableStore(spark, output_dir)
    ).read()


def stream_rfm_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return each buyer's last purchase date, order count and total spend."""
    orders = read_stream(spark, data_dir, "market_orders")
    raw = RawTables.from_parquet(spark, data_dir)
    buyers = jobs.track_buyer_totals(orders, raw, TableStore(spark, output_dir))
    return buyers.read().drop(jobs.BATCH)
