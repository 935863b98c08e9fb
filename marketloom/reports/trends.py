"""Item revenue over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_format, lag, month, year

from marketloom.functions.dates import truncate_to_month
from marketloom.functions.numeric import growth_percent, money_sum, rounded_mean
from marketloom.schemas import MONEY
from marketloom.warehouse.star import Star


def monthly_revenue(star: Star) -> DataFrame:
    """Return item revenue for each purchase month that has line items."""
    return (
        star.fact("date_id", "price")
        .filter(col("date_id").isNotNull())
        .groupBy(truncate_to_month("date_id").alias("month_start"))
        .agg(money_sum("price").alias("revenue"))
    )


def monthly_growth(star: Star) -> DataFrame:
    """Return monthly revenue with a rolling three-month total and growth, skipping empty months."""
    window = Window.orderBy("month_start")
    prev_revenue = lag("revenue").over(window)
    return monthly_revenue(star).select(
        year("month_start").alias("year"),
        month("month_start").alias("month"),
        "revenue",
        F.sum("revenue")
        .over(window.rowsBetween(-2, 0))
        .cast(MONEY)
        .alias("running_3mo_total"),
        prev_revenue.alias("prev_month_revenue"),
        growth_percent("revenue", prev_revenue).alias("mom_growth_pct"),
    )


def seasonality(star: Star) -> DataFrame:
    """Return revenue by month of the year: the total and the mean over years that month had sales."""
    return (
        monthly_revenue(star)
        .groupBy(
            month("month_start").alias("month"),
            date_format("month_start", "MMMM").alias("month_name"),
        )
        .agg(
            count("*").alias("n_years_with_sales"),
            money_sum("revenue").alias("total_revenue"),
            rounded_mean("revenue").alias("avg_revenue_per_year"),
        )
        .orderBy("month")
    )
