"""Recency, frequency and monetary value (RFM) metrics per customer."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit

from marketloom.functions.columns import as_column
from marketloom.functions.dates import SECONDS_PER_DAY, seconds_between
from marketloom.functions.numeric import money_sum_or_zero
from marketloom.functions.orders import is_delivered
from marketloom.schemas import MONEY, TIMESTAMP, require_columns
from marketloom.sources.scratch import materialize_and_observe
from marketloom.warehouse.star import Star

CUSTOMER_KEY = "customer_unique_id"
METRICS = ("recency", "frequency", "monetary")
FACT_COLUMNS = ("customer_id", "order_status", "date_id", "payment_value")


def delivered_purchases(star: Star) -> DataFrame:
    """Return one row per delivered order of a known customer, with its date and total payment."""
    delivered = star.orders(*FACT_COLUMNS).filter(is_delivered())
    matched_orders = star.with_customer(delivered).filter(col(CUSTOMER_KEY).isNotNull())
    return matched_orders.select(CUSTOMER_KEY, "order_id", "date_id", "payment_value")


def buyer_totals(purchases: DataFrame, customer_col: str = CUSTOMER_KEY) -> DataFrame:
    """Aggregate order-grain rows into last purchase date, order count and spend per customer."""
    return purchases.groupBy(customer_col).agg(
        F.max("date_id").alias("last_purchase_date"),
        count("order_id").alias("frequency"),
        money_sum_or_zero("payment_value").alias("monetary"),
    )


def buyer_metrics(star: Star, snapshot_date: date | None = None) -> DataFrame:
    """Compute RFM metrics for each customer with a delivered order."""
    return with_recency(buyer_totals(delivered_purchases(star)), snapshot_date)


def compute_rfm(
    rows: DataFrame,
    snapshot_date: date | None = None,
    *,
    customer_col: str = CUSTOMER_KEY,
    order_col: str = "order_id",
    date_col: str = "date_id",
    monetary_col: str = "payment_value",
) -> DataFrame:
    """Compute RFM metrics from any table of orders, or of line items that repeat the order amount.

    Recency is the number of full 24-hour periods from a customer's latest date or timestamp to
    ``snapshot_date``. The snapshot defaults to the latest purchase overall and does not filter
    rows. Order amounts are rounded to the cent. Rows with a null customer or order ID are dropped.
    Raises ``KeyError`` if a required column is missing.
    """
    require_columns(rows, [customer_col, order_col, date_col, monetary_col])
    purchases = (
        rows.select(
            as_column(customer_col).alias(CUSTOMER_KEY),
            as_column(order_col).alias("order_id"),
            as_column(date_col).cast(TIMESTAMP).alias("time"),
            as_column(monetary_col).try_cast(MONEY).alias("amount"),
        )
        .dropna(subset=[CUSTOMER_KEY, "order_id"])
        .groupBy(CUSTOMER_KEY, "order_id")
        .agg(F.max("time").alias("date_id"), F.max("amount").alias("payment_value"))
    )
    metrics = with_recency(buyer_totals(purchases), snapshot_date)
    return metrics.withColumnRenamed(CUSTOMER_KEY, customer_col)


def with_recency(totals: DataFrame, snapshot_date: date | None = None) -> DataFrame:
    """Convert ``last_purchase_date`` to days before ``snapshot_date``, without filtering rows.

    The snapshot defaults to the latest purchase date. Finding it requires computing all totals, so
    they are materialized and the date is observed during the write. Later passes then read the
    smaller materialized table.
    """
    if snapshot_date is None:
        totals, snapshot_date = materialize_and_observe(
            totals, F.max("last_purchase_date")
        )
    snapshot = lit(snapshot_date and snapshot_date.isoformat()).cast(TIMESTAMP)
    seconds = seconds_between(col("last_purchase_date").cast(TIMESTAMP), snapshot)
    recency = floor(seconds / SECONDS_PER_DAY).cast("int").alias("recency")
    return totals.select(CUSTOMER_KEY, recency, "frequency", "monetary")
