"""Jobs that build, validate and update the star schema from a directory of raw Parquet tables.

Jobs that persist data write under ``output_dir``, or to a scratch directory if none is given.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators.keys import enforce_checks, key_checks
from marketloom.schemas import LINE_KEY
from marketloom.sources.raw import RawTables
from marketloom.sources.store import TableStore
from marketloom.warehouse import constraints, fact, updates
from marketloom.warehouse.payments import load_payments
from marketloom.warehouse.quarantine import load_with_quarantine
from marketloom.warehouse.star import FACT_TABLE, DerivedStar, StoredStar, run_sql

SALES_BY_WEEKDAY_SQL = """
SELECT day_of_week, is_weekend, sum(n_items) AS n_items, sum(n_orders) AS n_orders,
       CAST(sum(revenue) AS DECIMAL(18, 2)) AS revenue
FROM (
    SELECT date_id, count(*) AS n_items, count(DISTINCT order_id) AS n_orders, sum(price) AS revenue
    FROM fact_order_item
    WHERE order_status = :status AND price >= :min_price
    GROUP BY date_id
) JOIN dim_date USING (date_id)
GROUP BY day_of_week, is_weekend
"""


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension. Fails on a duplicate ``customer_id``."""
    customers = DerivedStar.from_parquet(spark, data_dir).dimension("dim_customer")
    enforce_checks(key_checks({"customer": customers}))
    return customers


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller dimension. Fails on a duplicate ``seller_id``."""
    sellers = DerivedStar.from_parquet(spark, data_dir).dimension("dim_seller")
    enforce_checks(key_checks({"seller": sellers}))
    return sellers


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension. Fails on duplicate ids or fan-out in the translation join."""
    star = DerivedStar.from_parquet(spark, data_dir)
    enforce_checks(constraints.product_source_checks(star.raw))
    return star.dimension("dim_product")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension covering the full range of purchase dates."""
    return DerivedStar.from_parquet(spark, data_dir).dimension("dim_date")


def dim_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geolocation dimension with one centroid, city and state per zip prefix."""
    return DerivedStar.from_parquet(spark, data_dir).dimension("dim_geolocation")


def payments_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's total payment, main payment type and maximum number of instalments."""
    return fact.payments_per_order(
        RawTables.from_parquet(spark, data_dir)["order_payments"]
    )


def reviews_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's mean review score as an integer."""
    return fact.reviews_per_order(
        RawTables.from_parquet(spark, data_dir)["order_reviews"]
    )


def fact_order_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order-line fact table. Fails on duplicate line keys or join fan-out."""
    star = DerivedStar.from_parquet(spark, data_dir)
    enforce_checks(constraints.fact_source_checks(star.raw))
    return star.fact()


def fact_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per payment with its order's customer, date and status, and read it back."""
    return load_payments(
        RawTables.from_parquet(spark, data_dir), TableStore(spark, output_dir)
    )


def fact_quarantine_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load or quarantine each order line, and return its outcome and violated rules."""
    raw = RawTables.from_parquet(spark, data_dir)
    store = TableStore(spark, output_dir)
    return load_with_quarantine(raw, store).select(*LINE_KEY, "outcome", "reasons")


def star_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the star schema's primary key, foreign key and grain constraints."""
    star = DerivedStar.from_parquet(spark, data_dir)
    return constraints.constraint_report(star, star.raw["order_items"])


def warehouse_sql_query(
    spark: SparkSession,
    data_dir: str,
    status: str = "delivered",
    min_price: Decimal = Decimal("100.00"),
) -> DataFrame:
    """Return sales by weekday for an order status and minimum price, using parameterized SQL."""
    star = DerivedStar.from_parquet(spark, data_dir)
    return run_sql(
        spark, star, SALES_BY_WEEKDAY_SQL, {"status": status, "min_price": min_price}
    )


def orders_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the orders table, upsert the order change feed and return the result."""
    raw = RawTables.from_parquet(spark, data_dir)
    table = updates.store_orders(TableStore(spark, output_dir), raw["market_orders"])
    updates.merge_orders(table, raw["order_updates"])
    return table.read()


def fact_incremental_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table, merge the order change feed and return each line's order header."""
    source = DerivedStar.from_parquet(spark, data_dir)
    target = StoredStar(TableStore(spark, output_dir))
    for table in ("dim_date", FACT_TABLE):
        target.replace(table, source.table(table))
    updates.merge_into_fact(target, source.raw["order_updates"])
    return target.fact(*LINE_KEY, *fact.HEADER_COLUMNS)
