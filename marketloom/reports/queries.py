"""Business reports over a directory of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.reports import customers, delivery, kpis, products, slices, trends
from marketloom.reports.views import query_view
from marketloom.sources.raw import RawTables
from marketloom.warehouse.star import DerivedStar


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product categories by item revenue."""
    return products.top_categories(DerivedStar.from_parquet(spark, data_dir))


def kpi_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of item revenue."""
    return products.category_mix(DerivedStar.from_parquet(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by item revenue in each category."""
    return products.top_products_per_category(DerivedStar.from_parquet(spark, data_dir))


def top_decile_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10% of products by item revenue, with percentile and decile."""
    return products.top_decile_products(DerivedStar.from_parquet(spark, data_dir))


def best_category_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category with the highest item revenue in each quarter."""
    return products.best_category_per_quarter(DerivedStar.from_parquet(spark, data_dir))


def paid_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid revenue by category, counting each payment once."""
    return products.paid_revenue_by_category(DerivedStar.from_parquet(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly item revenue with a rolling three-month total and month-over-month growth."""
    return trends.monthly_growth(DerivedStar.from_parquet(spark, data_dir))


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item revenue by month of the year."""
    return trends.seasonality(DerivedStar.from_parquet(spark, data_dir))


def state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item revenue, order count and customer count by customer state."""
    return customers.state_revenue(DerivedStar.from_parquet(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with the five highest distinct totals of line-level payments."""
    return customers.top_customers(DerivedStar.from_parquet(spark, data_dir))


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and 90th percentile of order value by customer state."""
    return customers.order_value_percentiles(DerivedStar.from_parquet(spark, data_dir))


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and 90th percentile of order value by customer state."""
    return customers.approx_order_value_percentiles(
        DerivedStar.from_parquet(spark, data_dir)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention by cohort month and months since first purchase."""
    return customers.cohort_retention(DerivedStar.from_parquet(spark, data_dir))


def installments_by_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean installments and payment value across line items, by review score."""
    return customers.installments_by_review(DerivedStar.from_parquet(spark, data_dir))


def seller_state_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time delivery rate by seller state."""
    return delivery.seller_state_on_time(DerivedStar.from_parquet(spark, data_dir))


def category_delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean delivery time by product category."""
    return delivery.category_delivery_time(DerivedStar.from_parquet(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, on-time performance and review score for each seller."""
    return delivery.seller_scorecard(DerivedStar.from_parquet(spark, data_dir))


def freight_distance_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight and distance for each pair of seller state and customer state."""
    return delivery.freight_by_lane(DerivedStar.from_parquet(spark, data_dir))


def delivery_delay_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review scores for late and on-time deliveries by customer state."""
    raw = RawTables.from_parquet(spark, data_dir)
    return delivery.delay_and_reviews(
        raw["market_orders"], raw["customers"], raw["order_reviews"]
    )


def dashboard_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales for every combination of the month, state and category filters."""
    return slices.dashboard_slices(DerivedStar.from_parquet(spark, data_dir))


def v_kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's overview KPIs."""
    return query_view(DerivedStar.from_parquet(spark, data_dir), "v_kpi_overview")


def v_kpi_overview_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview KPIs, counting payments once per order instead of per line item."""
    return query_view(
        DerivedStar.from_parquet(spark, data_dir), "v_kpi_overview", "order"
    )


def v_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's monthly line-level payments, order count and revenue growth."""
    return query_view(DerivedStar.from_parquet(spark, data_dir), "v_revenue_by_month")


def v_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's line-level payments, order count and review score by category."""
    return query_view(
        DerivedStar.from_parquet(spark, data_dir), "v_revenue_by_category"
    )


def v_revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line-level payments, orders, customers and centroid by state for the dashboard map."""
    return query_view(DerivedStar.from_parquet(spark, data_dir), "v_revenue_by_state")


def v_delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's delivery metrics, counting each delivered order once."""
    return query_view(DerivedStar.from_parquet(spark, data_dir), "v_delivery_metrics")


def v_payment_type_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's line-level payments by payment type."""
    return query_view(DerivedStar.from_parquet(spark, data_dir), "v_payment_type_split")


def kpi_sales_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid revenue, order count, order value, active customers and repeat purchase rate."""
    raw = RawTables.from_parquet(spark, data_dir)
    return kpis.sales_scorecard(
        raw["market_orders"], raw["order_payments"], raw["customers"]
    )


def kpi_service_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean review score, on-time rate and delivery time."""
    raw = RawTables.from_parquet(spark, data_dir)
    return kpis.service_scorecard(raw["market_orders"], raw["order_reviews"])


def kpi_monthly_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct active customers per month."""
    raw = RawTables.from_parquet(spark, data_dir)
    return kpis.monthly_active(raw["market_orders"], raw["customers"])


def kpi_mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly paid revenue and its month-over-month growth."""
    raw = RawTables.from_parquet(spark, data_dir)
    return kpis.monthly_payment_growth(raw["market_orders"], raw["order_payments"])


def kpi_rolling_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 30-day paid revenue for each calendar day."""
    raw = RawTables.from_parquet(spark, data_dir)
    return kpis.rolling_revenue(raw["market_orders"], raw["order_payments"])


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate rolling 30-day distinct customer count for each calendar day."""
    raw = RawTables.from_parquet(spark, data_dir)
    return kpis.rolling_active_customers(raw["market_orders"], raw["customers"])
