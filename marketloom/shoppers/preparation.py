"""Clean and enrich the raw shopper table for reporting."""

from pyspark.sql import DataFrame

from marketloom.functions.columns import recode
from marketloom.operators.cleaning import normalize_names
from marketloom.operators.quantiles import fill_with_group_median, with_quantile_bins
from marketloom.schemas import SHOPPERS, conform_to_schema

# Age quartile labels, youngest first.
AGE_GROUPS = ("Young Adult", "Adult", "Middle-aged", "Senior")

# Days between purchases for each reported purchase frequency.
FREQUENCY_DAYS = {
    "Weekly": 7,
    "Fortnightly": 14,
    "Bi-Weekly": 14,
    "Monthly": 30,
    "Quarterly": 90,
    "Every 3 Months": 90,
    "Annually": 365,
}


def standardize(raw_df: DataFrame) -> DataFrame:
    """Normalize column names to snake case and cast to declared types, keeping extra columns."""
    renamed_df = normalize_names(raw_df)
    typed_df = conform_to_schema(renamed_df, dict(renamed_df.dtypes) | SHOPPERS)
    return typed_df.withColumnRenamed("purchase_amount_usd", "purchase_amount")


def with_filled_ratings(shoppers: DataFrame) -> DataFrame:
    """Impute missing ratings with the category median."""
    return fill_with_group_median(shoppers, "review_rating", "category")


def with_age_group(shoppers: DataFrame) -> DataFrame:
    """Add an ``age_group`` column based on age quartiles."""
    return with_quantile_bins(shoppers, "age", AGE_GROUPS, "age_group")


def prepare(shoppers: DataFrame) -> DataFrame:
    """Impute and enrich standardized data. Drop the promo flag, which duplicates the discount flag."""
    return (
        with_filled_ratings(with_age_group(shoppers))
        .withColumn(
            "purchase_frequency_days", recode("frequency_of_purchases", FREQUENCY_DAYS)
        )
        .drop("promo_code_used")
    )
