"""SQL definitions of the six dashboard views.

The views are defined in SQL rather than as DataFrames because Spark resolves a SQL view on every
read, so a published view reflects the latest warehouse load without a refresh.

The views first aggregate line items to order grain, which replaces a distinct count with a plain
count. ``{paid}`` is the aggregate function applied to ``payment_value``: ``sum`` counts a payment
once per line item and ``max`` once per order. ``{by_order}`` adds the ``order_id`` grouping key
where only ``max`` needs it.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from marketloom.functions.numeric import money_sum
from marketloom.operators.frames import union_all
from marketloom.schemas import MONEY
from marketloom.warehouse.star import (
    FACT_TABLE,
    Star,
    StoredStar,
    create_view,
    view_name,
)

PAYMENT_GRAINS = {
    "line": {"paid": "sum", "by_order": ""},
    "order": {"paid": "max", "by_order": "order_id,"},
}


@dataclass(frozen=True)
class View:
    """A SQL template with table placeholders, and the fact columns and dimensions it reads."""

    statement: str
    fact_columns: tuple[str, ...]
    dimensions: tuple[str, ...] = ()

    def render(self, payment_grain: str, resolve_table: Callable[[str], str]) -> str:
        """Render the SQL for ``payment_grain``, mapping table names with ``resolve_table``."""
        tables = {
            table: resolve_table(table) for table in (FACT_TABLE, *self.dimensions)
        }
        return self.statement.format(**PAYMENT_GRAINS[payment_grain], **tables)


VIEWS = {
    "v_kpi_overview": View(
        """
        SELECT count(*) AS total_orders,
               CAST(sum(paid) AS DECIMAL(18, 2)) AS total_revenue,
               try_divide(double(sum(paid)), count(*)) AS aov,
               count(DISTINCT customer_id) AS active_customers,
               try_divide(sum(points), sum(scored)) AS avg_review_score
        FROM (
            SELECT customer_id, {paid}(payment_value) AS paid,
                   sum(review_score) AS points, count(review_score) AS scored
            FROM {fact_order_item}
            GROUP BY order_id, customer_id
        )
        """,
        ("order_id", "customer_id", "payment_value", "review_score"),
    ),
    "v_revenue_by_month": View(
        """
        WITH per_order AS (
            SELECT trunc(date_id, 'month') AS month_start, {paid}(payment_value) AS paid
            FROM {fact_order_item}
            WHERE date_id IS NOT NULL
            GROUP BY order_id, date_id
        ), per_month AS (
            SELECT month_start, CAST(sum(paid) AS DECIMAL(18, 2)) AS revenue,
                   count(*) AS order_count
            FROM per_order
            GROUP BY month_start
        )
        SELECT year(month_start) AS year, month(month_start) AS month, * EXCEPT (previous),
               CAST(try_divide(100 * (revenue - previous), previous) AS DECIMAL(18, 2))
                   AS mom_growth_pct
        FROM (SELECT *, lag(revenue) OVER (ORDER BY month_start) AS previous FROM per_month)
        """,
        ("order_id", "date_id", "payment_value"),
    ),
    # An order can span categories, so this view always counts a payment once per line item.
    "v_revenue_by_category": View(
        """
        WITH per_order AS (
            SELECT product_category_name_english AS category, sum(payment_value) AS paid,
                   sum(review_score) AS points, count(review_score) AS scored
            FROM {fact_order_item} JOIN {dim_product} USING (product_id)
            GROUP BY order_id, product_category_name_english
        ), per_category AS (
            SELECT category, CAST(sum(paid) AS DECIMAL(18, 2)) AS revenue, count(*) AS order_count,
                   try_divide(CAST(sum(points) AS DECIMAL(18, 0)), sum(scored)) AS score
            FROM per_order
            GROUP BY category
        )
        SELECT category, revenue,
               CAST(try_divide(100 * revenue, sum(revenue) OVER ()) AS DECIMAL(18, 2))
                   AS pct_of_total,
               order_count, CAST(score AS DECIMAL(18, 2)) AS avg_review
        FROM per_category
        """,
        ("order_id", "product_id", "payment_value", "review_score"),
        ("dim_product",),
    ),
    "v_revenue_by_state": View(
        """
        WITH per_order AS (
            SELECT customer_id, {paid}(payment_value) AS paid
            FROM {fact_order_item}
            GROUP BY order_id, customer_id
        ), sales AS (
            SELECT customer_state, CAST(sum(paid) AS DECIMAL(18, 2)) AS revenue, count(*) AS orders,
                   count(DISTINCT customer_unique_id) AS customers
            FROM per_order JOIN {dim_customer} USING (customer_id)
            GROUP BY customer_state
        ), centres AS (
            SELECT geolocation_state AS customer_state,
                   avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
            FROM {dim_geolocation}
            GROUP BY geolocation_state
        )
        SELECT * FROM sales LEFT JOIN centres USING (customer_state)
        """,
        ("order_id", "customer_id", "payment_value"),
        ("dim_customer", "dim_geolocation"),
    ),
    "v_delivery_metrics": View(
        """
        WITH arrivals AS (
            SELECT DISTINCT order_id,
                   datediff(delivered_customer_date, date_id) AS days_taken,
                   datediff(delivered_customer_date, order_estimated_delivery_date) AS days_late
            FROM {fact_order_item}
            WHERE order_status = 'delivered' AND delivered_customer_date IS NOT NULL
        )
        SELECT count(*) AS delivered_orders,
               CAST(try_divide(100.0 * count_if(days_late <= 0), count(*)) AS DECIMAL(18, 2))
                   AS on_time_rate,
               CAST(try_divide(1.0 * sum(days_taken), count(days_taken)) AS DECIMAL(18, 2))
                   AS avg_delivery_days,
               sum(if(days_late > 0, 1, 0)) AS late_orders_count
        FROM arrivals
        """,
        (
            "order_id",
            "order_status",
            "date_id",
            "delivered_customer_date",
            "order_estimated_delivery_date",
        ),
    ),
    "v_payment_type_split": View(
        """
        WITH rolled_up AS (
            SELECT payment_type, {paid}(payment_value) AS paid
            FROM {fact_order_item}
            WHERE payment_type IS NOT NULL
            GROUP BY {by_order} payment_type
        ), per_type AS (
            SELECT payment_type, CAST(sum(paid) AS DECIMAL(18, 2)) AS revenue
            FROM rolled_up
            GROUP BY payment_type
        )
        SELECT *,
               CAST(try_divide(100 * revenue, sum(revenue) OVER ()) AS DECIMAL(18, 2))
                   AS pct_of_total
        FROM per_type
        """,
        ("order_id", "payment_type", "payment_value"),
    ),
}


def query_view(star: Star, name: str, payment_grain: str = "line") -> DataFrame:
    """Run a view's query against any star schema without publishing the view."""
    view = VIEWS[name]
    fact = star.fact(*view.fact_columns)
    tables = {FACT_TABLE: fact} | {
        table: star.dimension(table) for table in view.dimensions
    }
    statement = view.render(payment_grain, lambda table: "{" + table + "}")
    return fact.sparkSession.sql(statement, **tables)


def publish_views(
    star: StoredStar, payment_grain: str = "line", database: str | None = None
) -> None:
    """Register the star schema's tables, then create or replace the six dashboard views.

    The views are session-scoped unless ``database`` names a catalog database to persist them in.
    """
    star.register(database)
    for name, view in VIEWS.items():
        query = view.render(payment_grain, lambda table: view_name(table, database))
        create_view(star.store.spark, name, query, database)


def summarize_published_views(spark: SparkSession) -> DataFrame:
    """Return each published view's row count and total revenue (null without a revenue column)."""

    def summarize_view(name: str) -> DataFrame:
        view = spark.table(name)
        revenue_col = next(
            (c for c in ("revenue", "total_revenue") if c in view.columns), None
        )
        revenue = money_sum(revenue_col) if revenue_col else lit(None).cast(MONEY)
        return view.agg(
            lit(name).alias("view_name"),
            count("*").alias("n_rows"),
            revenue.alias("revenue"),
        )

    return union_all(summarize_view(name) for name in VIEWS)
