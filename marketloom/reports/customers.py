"""Customer reports: revenue by state, top spenders and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc_nulls_first,
    months_between,
    percentile_approx,
    when,
)

from marketloom.functions.dates import truncate_to_month
from marketloom.functions.numeric import (
    money_sum,
    rounded_mean,
    rounded_percent,
    rounded_ratio,
)
from marketloom.functions.orders import order_payment
from marketloom.operators.quantiles import grouped_quantiles
from marketloom.operators.ranking import top_n_by_dense_rank
from marketloom.schemas import MONEY
from marketloom.sources.scratch import materialize
from marketloom.warehouse.star import Star

ORDER_VALUE_QUANTILES = {"median_order_value": 0.5, "p90_order_value": 0.9}


def state_revenue(star: Star) -> DataFrame:
    """Aggregate item revenue, order count and distinct customers by customer state."""
    return (
        star.with_customer(star.orders("customer_id"))
        .groupBy("customer_state")
        .agg(
            money_sum("item_revenue").alias("total_revenue"),
            count("*").alias("n_orders"),
            count_distinct("customer_unique_id").alias("n_customers"),
        )
        .orderBy(desc_nulls_first("total_revenue"), "customer_state")
    )


def top_customers(star: Star, n: int = 5, payment_grain: str = "line") -> DataFrame:
    """Return customers in the top ``n`` dense ranks by line-level payments; ties share a rank."""
    spend = (
        star.with_customer(star.orders("customer_id", "payment_value"))
        .groupBy("customer_unique_id")
        .agg(
            money_sum(order_payment(payment_grain)).alias("total_spend"),
            count("*").alias("n_orders"),
        )
    )
    return top_n_by_dense_rank(materialize(spend), "total_spend", n, "spend_rank")


def order_value_percentiles(star: Star) -> DataFrame:
    """Compute the mean, exact median and exact p90 of item revenue per order, by state."""
    counts = materialize(
        _order_values(star).groupBy("customer_state", "item_revenue").count()
    )
    value = col("item_revenue")
    n_orders = col("count")
    mean = rounded_ratio(
        F.sum(value * n_orders), F.sum(when(value.isNotNull(), n_orders))
    )
    totals = counts.groupBy("customer_state").agg(
        F.sum(n_orders).alias("n_orders"), mean.alias("mean_order_value")
    )
    quantiles = grouped_quantiles(
        counts,
        "item_revenue",
        ["customer_state"],
        ORDER_VALUE_QUANTILES,
        counted_in="count",
    ).withColumnRenamed("customer_state", "state")
    join_condition = col("customer_state").eqNullSafe(col("state"))
    rounded_cols = (
        F.round(name, 2).cast(MONEY).alias(name) for name in ORDER_VALUE_QUANTILES
    )
    return totals.join(quantiles, join_condition, "left").select(
        *totals.columns, *rounded_cols
    )


def approx_order_value_percentiles(star: Star, accuracy: int = 10_000) -> DataFrame:
    """Estimate order value percentiles in one pass, within ``1 / accuracy`` relative rank error."""
    percentiles = percentile_approx(
        "item_revenue", list(ORDER_VALUE_QUANTILES.values()), accuracy
    )
    return (
        _order_values(star)
        .filter(col("item_revenue").isNotNull())
        .groupBy("customer_state")
        .agg(
            count("*").alias("n_orders"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(ORDER_VALUE_QUANTILES)
            ),
        )
    )


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first purchase month."""
    # Deduplicate by customer and month, so each window partition has at most one row per month.
    customer_months = (
        star.with_customer(star.orders("customer_id", "date_id"))
        .filter(col("customer_unique_id").isNotNull() & col("date_id").isNotNull())
        .select("customer_unique_id", truncate_to_month("date_id").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month",
            F.min("month").over(Window.partitionBy("customer_unique_id")),
        )
    )
    cohort_index = (
        months_between("month", "cohort_month").cast("int").alias("cohort_index")
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        customer_months.groupBy("cohort_month", cohort_index)
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn(
            "retention_rate_pct", rounded_percent("active_customers", "cohort_size")
        )
        .orderBy("cohort_month", "cohort_index")
    )


def installments_by_review(star: Star) -> DataFrame:
    """Average installments and payment by review score, weighting orders by line item count."""
    return (
        star.fact("review_score", "payment_installments", "payment_value")
        .filter(col("review_score").isNotNull())
        .groupBy("review_score")
        .agg(
            count("*").alias("n_items"),
            rounded_mean("payment_installments").alias("avg_installments"),
            rounded_mean("payment_value").alias("avg_payment_value"),
        )
        .orderBy("review_score")
    )


def _order_values(star: Star) -> DataFrame:
    return star.with_customer(star.orders("customer_id")).select(
        "customer_state", "item_revenue"
    )
