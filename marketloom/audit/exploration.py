"""Exploratory analysis of raw tables: date range, amounts, frequencies, trends, order features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    lag,
    lead,
    lit,
    log10,
    row_number,
    when,
)

from marketloom.functions.dates import days_between
from marketloom.functions.numeric import (
    money_sum_or_zero,
    null_to_zero,
    percent,
    rounded_percent,
)
from marketloom.functions.orders import purchase_month
from marketloom.operators.cleaning import replace_nan_with_null
from marketloom.operators.frames import union_all, with_scalars
from marketloom.operators.outliers import box_statistics
from marketloom.operators.quantiles import ColumnQuantiles, column_quantiles
from marketloom.operators.statistics import (
    QUARTILES,
    describe,
    histograms,
    value_counts,
)
from marketloom.warehouse.fact import join_by_order, mean_review_scores, payment_totals

DAYS_PER_MONTH = 30.4
MONEY_QUANTILES = {**QUARTILES, "p95": 0.95}
ORDER_FEATURES = (
    "price",
    "freight_value",
    "product_weight_g",
    "product_volume_l",
    "payment_value",
    "payment_installments",
    "review_score",
)


def purchase_date_range(orders: DataFrame) -> DataFrame:
    """Return one row with the first and last purchase times and the span in whole days and months."""
    return (
        orders.agg(
            F.min("order_purchase_timestamp").alias("earliest"),
            F.max("order_purchase_timestamp").alias("latest"),
        )
        .withColumn("span_days", floor(days_between("earliest", "latest")).cast("int"))
        .withColumn("span_months", col("span_days") / DAYS_PER_MONTH)
    )


def money_quantiles(items: DataFrame, payments: DataFrame) -> ColumnQuantiles:
    """Compute :data:`MONEY_QUANTILES` per money column, for reuse as ``precomputed`` below."""
    return column_quantiles(
        _select_money_columns(items, payments), list(MONEY_QUANTILES.values())
    )


def money_describe(
    items: DataFrame, payments: DataFrame, precomputed: ColumnQuantiles | None = None
) -> DataFrame:
    """Return summary statistics for payment, price and freight, including the 95th percentile."""
    return describe(
        *_select_money_columns(items, payments),
        quantiles=MONEY_QUANTILES,
        found=precomputed
    ).drop("nulls")


def money_histograms(
    items: DataFrame, payments: DataFrame, bins: int = 60
) -> DataFrame:
    """Return histograms of payment, price, freight and the log10 of positive payments."""
    payment_amounts, item_amounts = _select_money_columns(items, payments)
    payment_amounts = payment_amounts.withColumn(
        "log_payment_value", log10("payment_value")
    )
    return histograms(payment_amounts, item_amounts, bins=bins).withColumnRenamed(
        "column_name", "series"
    )


def money_outliers(
    items: DataFrame, payments: DataFrame, precomputed: ColumnQuantiles | None = None
) -> DataFrame:
    """Return box plot statistics and outlier counts for payment, price and freight."""
    is_payment = col("column_name") == "payment_value"
    table_name = when(is_payment, "order_payments").otherwise("order_items")
    quartiles = precomputed and {
        name: values[: len(QUARTILES)] for name, values in precomputed.items()
    }
    box_stats = box_statistics(
        *_select_money_columns(items, payments), quartiles=quartiles
    )
    return box_stats.select(table_name.alias("table_name"), "*")


def frequency_table(df: DataFrame, column: str, places: int = 2) -> DataFrame:
    """Return each non-null value of ``column`` as a string, with its count and percentage."""
    return value_counts(df, column).select(
        lit(column).alias("column_name"),
        col(column).cast("string").alias("value"),
        "n",
        rounded_percent("n", "n_values", places, half_even=True)
        .cast("decimal(18,2)")
        .alias("pct"),
    )


def value_distributions(
    reviews: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return frequency tables for review scores, order statuses and payment types."""
    return union_all(
        [
            frequency_table(reviews, "review_score", places=1),
            frequency_table(orders, "order_status"),
            frequency_table(payments, "payment_type"),
        ]
    )


def top_categories_by_items(
    items: DataFrame, products: DataFrame, translation: DataFrame, n: int = 20
) -> DataFrame:
    """Return the top ``n`` categories by order line count, using source names if untranslated."""
    category = coalesce("product_category_name_english", "product_category_name")
    categories = (
        products.filter(col("product_category_name").isNotNull())
        .join(translation, "product_category_name", "left")
        .select("product_id", category.alias("category"))
    )
    top_categories = (
        items.groupBy("product_id")
        .count()
        .join(categories, "product_id")
        .groupBy("category")
        .agg(F.sum("count").alias("n_items"))
        .orderBy(desc("n_items"), "category")
        .limit(n)
    )
    return with_scalars(
        top_categories, items.agg(count("*").alias("all_items"))
    ).select(
        "category", "n_items", percent("n_items", "all_items").alias("pct_of_items")
    )


def top_customer_states(customers: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` states by customer record count. There is one record per order."""
    return (
        value_counts(customers, "customer_state")
        .select(
            "customer_state",
            col("n").alias("n_customers"),
            percent("n", "n_rows").alias("pct_of_customers"),
        )
        .orderBy(desc("n_customers"), "customer_state")
        .limit(n)
    )


def monthly_trend(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return monthly order counts and revenue, excluding the partial first and last months."""
    month = col("purchase_month")
    month_window = Window.orderBy(month)
    order_count_window = Window.orderBy(desc("n_orders"), month)
    is_full_month = (
        lag(month).over(month_window).isNotNull()
        & lead(month).over(month_window).isNotNull()
    )
    return (
        orders.filter(col("order_purchase_timestamp").isNotNull())
        .join(payment_totals(payments), "order_id", "left")
        .groupBy(purchase_month().alias("purchase_month"))
        .agg(
            count("*").alias("n_orders"),
            money_sum_or_zero("payment_value").alias("revenue"),
        )
        .withColumn("is_inner", is_full_month)
        .filter("is_inner")
        .drop("is_inner")
        .withColumn("is_peak", row_number().over(order_count_window) == 1)
        .orderBy(month)
    )


def order_features(
    items: DataFrame, products: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute :data:`ORDER_FEATURES` for each order that has lines, a payment and a review."""
    volume_cm3 = (
        col("product_length_cm") * col("product_height_cm") * col("product_width_cm")
    )
    product_sizes = replace_nan_with_null(products).select(
        "product_id", "product_weight_g", (volume_cm3 / 1000).alias("product_volume_l")
    )
    order_totals = (
        items.join(product_sizes, "product_id", "left")
        .groupBy("order_id")
        .agg(
            money_sum_or_zero("price").alias("price"),
            money_sum_or_zero("freight_value").alias("freight_value"),
            null_to_zero(F.sum("product_weight_g")).alias("product_weight_g"),
            null_to_zero(F.sum("product_volume_l")).alias("product_volume_l"),
        )
    )
    order_aggregates = [payment_totals(payments), mean_review_scores(reviews)]
    return join_by_order(order_totals, order_aggregates, "inner").select(
        "order_id", *ORDER_FEATURES
    )


def _select_money_columns(
    items: DataFrame, payments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return payments.select("payment_value"), items.select("price", "freight_value")
