"""Precomputed aggregates for each combination of dashboard filters: month, state and category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct, grouping, when

from marketloom.functions.dates import truncate_to_month
from marketloom.functions.numeric import money_sum
from marketloom.warehouse.star import Star


def dashboard_slices(star: Star) -> DataFrame:
    """Aggregate items, orders, customers and item revenue by each subset of the filter dimensions.

    ``slice`` labels the grouping set with m (month), s (state) and c (category), or 'all' for the
    grand total. An order has one month and one state, so order counts are additive once line items
    are rolled up. Only customers need a distinct count, whereas a plain cube would shuffle every
    line item 24 times.
    """
    line_items = (
        star.fact("order_id", "customer_id", "date_id", "product_id", "price")
        .filter(col("date_id").isNotNull())
        .withColumn("month_start", truncate_to_month("date_id"))
    )
    order_keys = ["order_id", "customer_id", "month_start"]
    # A line item's category is never null, so null identifies the order-level subtotal row.
    per_order = (
        star.with_category(line_items)
        .groupingSets([order_keys, [*order_keys, "category"]], *order_keys, "category")
        .agg(count("*").alias("n_items"), money_sum("price").alias("revenue"))
    )

    month, state = "month_start", "customer_state"
    slice_label = concat_ws(
        "",
        when(grouping(month) == 0, "m"),
        when(grouping(state) == 0, "s"),
        when(col("category").isNotNull(), "c"),
    )
    grouping_sets = [
        [*subset, "category"] for subset in ([], [month], [state], [month, state])
    ]
    return (
        star.with_customer(per_order)
        .groupingSets(grouping_sets, month, state, "category")
        .agg(
            when(slice_label == "", "all").otherwise(slice_label).alias("slice"),
            F.sum("n_items").alias("n_items"),
            count("*").alias("n_orders"),
            count_distinct("customer_unique_id").alias("n_customers"),
            money_sum("revenue").alias("revenue"),
        )
        .select(
            "slice",
            month,
            state,
            "category",
            "n_items",
            "n_orders",
            "n_customers",
            "revenue",
        )
    )
