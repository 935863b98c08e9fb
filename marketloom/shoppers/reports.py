"""Reports over the prepared shopper table. Labels match exactly; nulls form their own group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    when,
)

from marketloom.functions.numeric import money_sum, rounded_mean, rounded_percent
from marketloom.operators.frames import with_scalars
from marketloom.operators.ranking import top_n_per_group

YES = "Yes"


def revenue_by(
    shoppers: DataFrame, group_col: str, output_col: str = "revenue"
) -> DataFrame:
    """Return revenue grouped by ``group_col``, highest first."""
    revenue_df = shoppers.groupBy(group_col).agg(
        money_sum("purchase_amount").alias(output_col)
    )
    return revenue_df.orderBy(desc_nulls_first(output_col), group_col)


def discounted_high_spend(shoppers: DataFrame) -> DataFrame:
    """Return discounted purchases at or above the overall mean purchase amount."""
    amount = col("purchase_amount")
    totals_df = shoppers.agg(F.sum(amount).alias("total"), count(amount).alias("n"))
    discounted_df = shoppers.filter(col("discount_applied") == YES)
    # Cross-multiply to avoid the rounding error of a decimal mean.
    is_at_least_mean = amount * col("n") >= col("total")
    return (
        with_scalars(discounted_df, totals_df)
        .filter(is_at_least_mean)
        .select("customer_id", amount)
    )


def top_rated_items(shoppers: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` items by mean rating. Unrated items sort first."""
    # Cast to decimal so that ties do not depend on floating-point summation order.
    rating = col("review_rating").cast("decimal(24,14)")
    return (
        shoppers.groupBy("item_purchased")
        .agg(avg(rating).alias("mean"))
        .orderBy(desc_nulls_first("mean"), asc_nulls_last("item_purchased"))
        .limit(n)
        .select(
            "item_purchased",
            F.round("mean", 2).cast("decimal(18,2)").alias("avg_rating"),
        )
    )


def shipping_spend(
    shoppers: DataFrame, shipping_types: Sequence[str] = ("Standard", "Express")
) -> DataFrame:
    """Return the mean purchase amount for each of ``shipping_types``."""
    return (
        shoppers.filter(col("shipping_type").isin(*shipping_types))
        .groupBy("shipping_type")
        .agg(rounded_mean("purchase_amount").alias("avg_purchase_amount"))
    )


def subscription_spend(shoppers: DataFrame) -> DataFrame:
    """Return purchase count, mean spend and revenue by subscription status."""
    return (
        shoppers.groupBy("subscription_status")
        .agg(
            count("customer_id").alias("total_customers"),
            rounded_mean("purchase_amount").alias("avg_spend"),
            money_sum("purchase_amount").alias("total_revenue"),
        )
        .orderBy(asc_nulls_last("total_revenue"), desc_nulls_first("avg_spend"))
    )


def most_discounted_items(shoppers: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` items by percentage of discounted purchases."""
    discounted_count = count_if(col("discount_applied") == YES)
    return (
        shoppers.groupBy("item_purchased")
        .agg(rounded_percent(discounted_count, count("*")).alias("discount_rate"))
        .orderBy(desc("discount_rate"), asc_nulls_last("item_purchased"))
        .limit(n)
    )


def loyalty_tiers(shoppers: DataFrame) -> DataFrame:
    """Count shoppers per tier: 'New' (1 previous purchase), 'Returning' (2-10), otherwise 'Loyal'.

    Values of 0 and null also fall into 'Loyal'.
    """
    purchase_count = col("previous_purchases")
    tier = (
        when(purchase_count == 1, "New")
        .when(purchase_count.between(2, 10), "Returning")
        .otherwise("Loyal")
    )
    return shoppers.groupBy(tier.alias("customer_segment")).agg(
        count("*").alias("n_customers")
    )


def top_items_per_category(shoppers: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` most purchased items in each category."""
    counts_df = shoppers.groupBy("category", "item_purchased").agg(
        count("customer_id").alias("total_orders")
    )
    order_by = [desc("total_orders"), asc_nulls_last("item_purchased")]
    ranked_df = top_n_per_group(counts_df, ["category"], order_by, n, "item_rank")
    return ranked_df.select("item_rank", *counts_df.columns)


def repeat_buyers_by_subscription(shoppers: DataFrame, threshold: int = 5) -> DataFrame:
    """Count shoppers with more than ``threshold`` previous purchases by subscription status."""
    return (
        shoppers.filter(col("previous_purchases") > threshold)
        .groupBy("subscription_status")
        .agg(count("customer_id").alias("repeat_buyers"))
    )
