"""Star schema interface for reports, backed by stored tables or derived lazily from raw tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from marketloom.functions.columns import quoted
from marketloom.functions.dates import truncate_to_month
from marketloom.functions.numeric import money_sum
from marketloom.schemas import (
    DIM_DATE,
    DIMENSIONS,
    FACT_ORDER_ITEM,
    LINE_KEY,
    ORDER_ITEMS,
    STAR_TABLES,
    conform_to_schema,
    require_columns,
)
from marketloom.sources.merged import MergedTable
from marketloom.sources.raw import RawTables
from marketloom.sources.store import TableStore
from marketloom.warehouse import dimensions
from marketloom.warehouse.fact import join_by_order, join_to_lines, order_attributes

FACT_TABLE = "fact_order_item"


def with_purchase_month(fact: DataFrame) -> DataFrame:
    """Add ``purchase_month``, the partition column of the stored fact table."""
    return fact.withColumn("purchase_month", truncate_to_month("date_id"))


class Star(ABC):
    """An order-line fact table and its dimensions."""

    @abstractmethod
    def dimension(self, name: str) -> DataFrame:
        """Return a dimension by table name, such as 'dim_product'."""

    @abstractmethod
    def fact(self, *columns: str) -> DataFrame:
        """Return one row per order line with the given columns, or all columns by default."""

    @abstractmethod
    def register(self) -> None:
        """Register all six tables as SQL views in the current session."""

    @abstractmethod
    def require(self, table: str, *columns: str) -> None:
        """Raise unless ``table`` exists and has the given columns."""

    def orders(self, *columns: str) -> DataFrame:
        """Return one row per order that has lines, with the given order-level fact columns.

        ``n_items`` is the order's line count and ``item_revenue`` is the sum of its line prices.
        """
        return _aggregate_to_orders(self.fact("order_id", "price", *columns), *columns)

    def table(self, name: str) -> DataFrame:
        """Return the fact table or a dimension by name."""
        return self.fact() if name == FACT_TABLE else self.dimension(name)

    def centroids(self) -> DataFrame:
        """Return the mean coordinates of each zip prefix."""
        geolocation = self.dimension("dim_geolocation")
        return geolocation.select(dimensions.ZIP, "geolocation_lat", "geolocation_lng")

    def with_customer(self, df: DataFrame) -> DataFrame:
        """Inner join ``df`` to the customer dimension on ``customer_id``."""
        return df.join(self.dimension("dim_customer"), "customer_id")

    def with_seller(self, df: DataFrame) -> DataFrame:
        """Inner join ``df`` to the seller dimension on ``seller_id``."""
        return df.join(self.dimension("dim_seller"), "seller_id")

    def with_category(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the English ``category`` by joining on ``product_id`` (inner join by default)."""
        category = col("product_category_name_english").alias("category")
        products = self.dimension("dim_product").select("product_id", category)
        return df.join(products, "product_id", how)


class DerivedStar(Star):
    """A star schema derived lazily from raw tables, with only the joins requested columns need."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "DerivedStar":
        """Create a star schema from a directory of raw Parquet tables."""
        return cls(RawTables.from_parquet(spark, data_dir))

    def dimension(self, name: str) -> DataFrame:
        build, *sources = {
            "dim_customer": (dimensions.customer_dimension, "customers"),
            "dim_product": (
                dimensions.product_dimension,
                "products",
                "category_translation",
            ),
            "dim_seller": (dimensions.seller_dimension, "sellers"),
            "dim_date": (dimensions.date_dimension, "market_orders"),
            "dim_geolocation": (dimensions.geolocation_dimension, "geolocation"),
        }[name]
        return build(*(self.raw[source] for source in sources))

    def fact(self, *columns: str) -> DataFrame:
        columns = columns or tuple(FACT_ORDER_ITEM)
        items = self.raw["order_items"]
        item_columns = [
            name for name in ORDER_ITEMS if name in columns or name in LINE_KEY
        ]
        require_columns(items, item_columns)
        lines = join_to_lines(
            items.select(*item_columns), order_attributes(self.raw, columns)
        )
        return lines.select(*columns)

    def orders(self, *columns: str) -> DataFrame:
        # Aggregate first so the joins process only one row per order.
        totals = _aggregate_to_orders(self.raw["order_items"])
        joined = join_by_order(totals, order_attributes(self.raw, columns))
        return joined.select("order_id", *columns, "n_items", "item_revenue")

    def centroids(self) -> DataFrame:
        return dimensions.zip_centroids(self.raw["geolocation"])

    def register(self) -> None:
        for name in DIMENSIONS:
            self.dimension(name).createOrReplaceTempView(name)
        with_purchase_month(self.fact()).createOrReplaceTempView(FACT_TABLE)

    def require(self, table: str, *columns: str) -> None:
        declared = [column for column in columns if column in STAR_TABLES[table]]
        require_columns(
            self.fact(*declared) if table == FACT_TABLE else self.dimension(table),
            columns,
        )


class StoredStar(Star):
    """A star schema persisted by a warehouse load, including any changes merged since."""

    def __init__(self, store: TableStore):
        self.store = store
        self.lines = MergedTable(
            store,
            FACT_TABLE,
            {**FACT_ORDER_ITEM, "purchase_month": "date"},
            key=LINE_KEY,
            partition_by=["purchase_month"],
        )
        self.calendar = MergedTable(store, "dim_date", DIM_DATE, key=["date_id"])

    def dimension(self, name: str) -> DataFrame:
        if name == self.calendar.name:
            return self._current(self.calendar)
        return self.store.read(name, DIMENSIONS[name])

    def fact(self, *columns: str) -> DataFrame:
        return self._current(self.lines).select(*(columns or FACT_ORDER_ITEM))

    def register(self, database: str | None = None) -> None:
        """Register the tables as SQL-defined views, so each query reads the current files.

        If ``database`` is given, create permanent views there, visible to every session.
        """
        merged_queries = {
            table.name: table.as_sql() for table in (self.lines, self.calendar)
        }
        for name in STAR_TABLES:
            query = (
                merged_queries.get(name) or f"SELECT * FROM {self.store.sql_name(name)}"
            )
            create_view(self.store.spark, name, query, database)

    def replace(self, name: str, df: DataFrame) -> int:
        """Overwrite a table using its declared schema and return the number of rows written."""
        if name == FACT_TABLE:
            return self.lines.replace(with_purchase_month(df))
        if name == self.calendar.name:
            return self.calendar.replace(df)
        return self.store.write(name, conform_to_schema(df, DIMENSIONS[name]))

    def require(self, table: str, *columns: str) -> None:
        # Read without the declared schema, which would fill missing columns with nulls.
        require_columns(self.store.read(table), columns)

    def _current(self, table: MergedTable) -> DataFrame:
        if not table.exists():
            raise FileNotFoundError(f"no table {table.name!r} in {self.store.root}")
        return table.read()


def view_name(name: str, database: str | None = None) -> str:
    """Return a view's SQL identifier, qualified with ``database`` if given."""
    return f"{quoted(database)}.{name}" if database else name


def create_view(
    spark: SparkSession, name: str, query: str, database: str | None = None
) -> None:
    """Create or replace a permanent view in ``database``, or a temporary view if none is given."""
    view_type = "VIEW" if database else "TEMPORARY VIEW"
    spark.sql(f"CREATE OR REPLACE {view_type} {view_name(name, database)} AS {query}")


def run_sql(
    spark: SparkSession,
    star: Star,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL against the star schema. ``:name`` parameters are bound as values, never as SQL."""
    star.register()
    return spark.sql(statement, args=dict(parameters or {}))


def _aggregate_to_orders(lines: DataFrame, *order_columns: str) -> DataFrame:
    return lines.groupBy("order_id", *order_columns).agg(
        count("*").alias("n_items"), money_sum("price").alias("item_revenue")
    )
