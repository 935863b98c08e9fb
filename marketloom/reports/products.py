"""Revenue reports by category and by product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    lit,
    quarter,
    when,
    year,
)

from marketloom.functions.numeric import (
    money_sum,
    null_to_zero,
    percent,
    ratio,
    rounded_percent,
    rounded_ratio,
)
from marketloom.operators.ranking import top_n_per_group, top_percent
from marketloom.operators.statistics import grand_total
from marketloom.warehouse.dimensions import UNKNOWN_CATEGORY
from marketloom.warehouse.star import Star


def product_sales(star: Star) -> DataFrame:
    """Aggregate item revenue, line item count and non-null price count by product ID."""
    return (
        star.fact("product_id", "price")
        .groupBy("product_id")
        .agg(
            money_sum("price").alias("revenue"),
            count("*").alias("n_items"),
            count("price").alias("n_priced"),
        )
    )


def top_categories(star: Star, n: int = 10) -> DataFrame:
    """Return the top ``n`` categories by item revenue."""
    return (
        star.with_category(product_sales(star))
        .groupBy("category")
        .agg(
            money_sum("revenue").alias("total_revenue"),
            rounded_ratio(F.sum("revenue"), F.sum("n_priced")).alias("avg_item_price"),
            F.sum("n_items").alias("items_sold"),
        )
        .orderBy(desc_nulls_first("total_revenue"), "category")
        .limit(n)
    )


def category_mix(star: Star) -> DataFrame:
    """Return each category's item revenue and its percentage of the total."""
    return (
        star.with_category(product_sales(star))
        .groupBy("category")
        .agg(money_sum("revenue").alias("revenue"))
        .withColumn("mix_pct", rounded_percent("revenue", grand_total("revenue")))
        .orderBy(desc_nulls_first("revenue"), "category")
    )


def top_products_per_category(star: Star, n: int = 3) -> DataFrame:
    """Return the top ``n`` products by item revenue in each category."""
    sales = star.with_category(product_sales(star)).select(
        "category", "product_id", "revenue"
    )
    sort_order = [desc_nulls_first("revenue"), asc("product_id")]
    ranked = top_n_per_group(sales, ["category"], sort_order, n, "product_rank")
    return ranked.orderBy("category", "product_rank")


def top_decile_products(star: Star) -> DataFrame:
    """Return products with higher item revenue than at least 90% of the other products."""
    sales = product_sales(star).select("product_id", "revenue")
    return top_percent(sales, "revenue", "product_id", share=0.1, tiles=10).select(
        "product_id",
        "revenue",
        rounded_percent("n_lower", col("population") - 1).alias("percentile"),
        col("tile").alias("decile"),
    )


def best_category_per_quarter(star: Star) -> DataFrame:
    """Return the category with the highest item revenue in each calendar quarter."""
    per_product = (
        star.fact("date_id", "product_id", "price")
        .filter(col("date_id").isNotNull())
        .withColumns({"year": year("date_id"), "quarter": quarter("date_id")})
        .groupBy("year", "quarter", "product_id")
        .agg(money_sum("price").alias("revenue"))
    )
    per_category = (
        star.with_category(per_product)
        .groupBy("year", "quarter", "category")
        .agg(money_sum("revenue").alias("revenue"))
    )
    sort_order = [desc_nulls_first("revenue"), asc("category")]
    top_per_quarter = top_n_per_group(per_category, ["year", "quarter"], sort_order, 1)
    return top_per_quarter.drop("rank").orderBy("year", "quarter")


def paid_revenue_by_category(star: Star) -> DataFrame:
    """Return paid revenue by category, prorating each order's payment by price plus freight.

    If an order's total cost is zero, its payment is split equally across its line items.
    """
    line_items = star.fact(
        "order_id", "product_id", "price", "freight_value", "payment_value"
    )
    category = coalesce("category", lit(UNKNOWN_CATEGORY)).alias("category")
    # Pre-aggregate to one row per order and category to keep the window partitions small.
    per_order_category = (
        star.with_category(line_items, "left")
        .groupBy("order_id", "payment_value", category)
        .agg(
            count("*").alias("n_items"),
            F.sum(null_to_zero("price") + null_to_zero("freight_value")).alias("cost"),
        )
    )
    order_window = Window.partitionBy("order_id")
    cost = F.sum("cost").over(order_window)
    n_items = F.sum("n_items").over(order_window)
    share = when(cost > 0, ratio("cost", cost)).otherwise(ratio("n_items", n_items))
    return (
        per_order_category.withColumn("paid", null_to_zero("payment_value") * share)
        .groupBy("category")
        .agg(F.sum("n_items").alias("n_items"), F.sum("paid").alias("paid_revenue"))
        .withColumn("mix_pct", percent("paid_revenue", grand_total("paid_revenue")))
        .orderBy(desc("paid_revenue"), "category")
    )
