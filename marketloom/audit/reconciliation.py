"""Reconciliation of customer payments against order line totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from marketloom.functions.columns import cap
from marketloom.functions.numeric import money_sum_or_zero, percent
from marketloom.functions.orders import (
    MISMATCH_PERCENT,
    is_payment_mismatch,
    line_total,
)
from marketloom.operators.quantiles import column_quantiles
from marketloom.operators.statistics import histograms
from marketloom.schemas import MONEY
from marketloom.warehouse.fact import payment_totals


def reconcile(
    items: DataFrame, payments: DataFrame, threshold_percent: float = MISMATCH_PERCENT
) -> DataFrame:
    """Return item and payment totals and their discrepancy for each order that has both."""
    billed = items.groupBy("order_id").agg(
        money_sum_or_zero(line_total()).alias("item_total")
    )
    paid = payment_totals(payments).selectExpr(
        "order_id", "payment_value AS payment_total"
    )
    discrepancy = col("payment_total") - col("item_total")
    discrepancy_pct = when(
        col("item_total") > 0, percent(F.abs(discrepancy), "item_total")
    ).otherwise(0.0)
    return billed.join(paid, "order_id").withColumns(
        {
            "discrepancy": discrepancy.cast(MONEY),
            "discrepancy_pct": discrepancy_pct,
            "is_mismatch": is_payment_mismatch(threshold_percent),
        }
    )


def summarize_gaps(reconciled: DataFrame) -> DataFrame:
    """Return one row with the order count, mismatches and median absolute discrepancy."""
    abs_discrepancies = reconciled.select(F.abs("discrepancy").alias("gap"))
    (median,) = column_quantiles([abs_discrepancies], [0.5])["gap"]
    return reconciled.agg(
        count("*").alias("orders_compared"),
        count_if("is_mismatch").alias("mismatched"),
        percent(count_if("is_mismatch"), count("*")).alias("mismatched_pct"),
        lit(median).cast("double").alias("median_abs_discrepancy"),
    )


def gap_histogram(
    reconciled: DataFrame, bins: int = 60, cap_percent: float = 50.0
) -> DataFrame:
    """Bin orders by percentage discrepancy. Values above ``cap_percent`` fall in the last bin."""
    capped = reconciled.select(cap("discrepancy_pct", cap_percent).alias("gap"))
    return (
        histograms(capped, bins=bins)
        .drop("column_name")
        .withColumnRenamed("n", "n_orders")
    )
