"""Shopper queries over raw Parquet tables. Each query prepares only the columns it needs."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators.cleaning import check_columns_equal
from marketloom.operators.statistics import describe_all
from marketloom.shoppers import reports
from marketloom.shoppers.preparation import (
    standardize,
    with_age_group,
    with_filled_ratings,
)
from marketloom.sources.raw import RawTables


def shoppers_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for all numeric and string columns of the raw shopper table."""
    return describe_all(RawTables.from_parquet(spark, data_dir)["shoppers"])


def shoppers_columns_agree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the promo code column duplicates the discount column."""
    return check_columns_equal(
        _shoppers(spark, data_dir), "discount_applied", "promo_code_used"
    )


def shoppers_gender_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by gender."""
    return reports.revenue_by(_shoppers(spark, data_dir), "gender")


def shoppers_age_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by age quartile."""
    shoppers = with_age_group(_shoppers(spark, data_dir))
    return reports.revenue_by(shoppers, "age_group", "total_revenue")


def shoppers_discount_high_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discounted purchases at or above the overall mean purchase amount."""
    return reports.discounted_high_spend(_shoppers(spark, data_dir))


def shoppers_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items by mean rating, after imputing missing ratings."""
    return reports.top_rated_items(with_filled_ratings(_shoppers(spark, data_dir)))


def shoppers_shipping_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean purchase amount for standard and express shipping."""
    return reports.shipping_spend(_shoppers(spark, data_dir))


def shoppers_subscription_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spend between subscribers and non-subscribers."""
    return reports.subscription_spend(_shoppers(spark, data_dir))


def shoppers_discount_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items by percentage of discounted purchases."""
    return reports.most_discounted_items(_shoppers(spark, data_dir))


def shoppers_loyalty_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning and loyal shoppers."""
    return reports.loyalty_tiers(_shoppers(spark, data_dir))


def shoppers_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most purchased items in each category."""
    return reports.top_items_per_category(_shoppers(spark, data_dir))


def shoppers_repeat_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeat buyers by subscription status."""
    return reports.repeat_buyers_by_subscription(_shoppers(spark, data_dir))


def _shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(RawTables.from_parquet(spark, data_dir)["shoppers"])
