"""Business definitions as column expressions over the raw tables and the fact table."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marketloom.functions.dates import to_calendar_date, days_between, truncate_to_month

# Delivery times outside this range are treated as data errors.
MIN_DELIVERY_DAYS = 0
MAX_DELIVERY_DAYS = 90

# An order is flagged if its payments differ from its item total by more than this percentage.
MISMATCH_PERCENT = 10


def is_delivered() -> Column:
    """Check whether the status is exactly 'delivered' (case- and whitespace-sensitive)."""
    return col("order_status") == "delivered"


def purchase_date() -> Column:
    """Return the calendar date on which a raw order was placed."""
    return to_calendar_date("order_purchase_timestamp")


def purchase_month() -> Column:
    """Return the first day of the month in which a raw order was placed."""
    return truncate_to_month("order_purchase_timestamp")


def delivery_days() -> Column:
    """Return the fractional days between a raw order's purchase and its delivery."""
    return days_between("order_purchase_timestamp", "order_delivered_customer_date")


def line_total() -> Column:
    """Return an order line's price plus freight, or null if either is null."""
    return col("price") + col("freight_value")


def order_payment(payment_grain: str) -> Column:
    """Return an order's payment, counted once per item at 'line' grain or once at 'order' grain."""
    return col("payment_value") * {"line": col("n_items"), "order": 1}[payment_grain]


def is_payment_mismatch(threshold_percent: float = MISMATCH_PERCENT) -> Column:
    """Check if ``payment_total`` differs from a positive ``item_total`` beyond the threshold."""
    item_total = col("item_total")
    abs_diff = F.abs(col("payment_total") - item_total)
    return (item_total > 0) & (
        abs_diff * 100 > item_total * lit(Decimal(str(threshold_percent)))
    )
