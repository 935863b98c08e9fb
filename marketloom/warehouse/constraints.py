"""Star schema constraints. Parquet enforces none, so each is a query that counts violations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from marketloom.functions.numeric import null_to_zero
from marketloom.operators.frames import union_all
from marketloom.operators.keys import (
    duplicate_keys,
    fanout_check,
    key_checks,
    count_rows_per_key,
    violations,
    with_check_status,
)
from marketloom.schemas import LINE_KEY
from marketloom.sources.raw import RawTables
from marketloom.warehouse.star import Star

ENTITIES = ("customer", "product", "seller", "date")


def product_source_checks(raw: RawTables) -> DataFrame:
    """Check that the source tables yield one dimension row per product."""
    return union_all(
        [key_checks({"product": raw["products"]}), _translation_check(raw)]
    )


def fact_source_checks(raw: RawTables) -> DataFrame:
    """Check that the source tables yield one fact row per order line."""
    items = raw["order_items"]
    order_join_check = fanout_check(
        "order_join", items, raw["market_orders"], "order_id"
    )
    duplicate_check = violations(
        duplicate_keys(items, *LINE_KEY), line_key=F.sum("repeats")
    )
    # Filter pushdown lets Parquet answer this from null count statistics wherever no ID is null.
    null_check = violations(
        items.filter(col("order_id").isNull()), order_id_not_null=count("*")
    )
    return union_all([duplicate_check, null_check, order_join_check])


def source_checks(raw: RawTables) -> DataFrame:
    """Return all source checks that must pass before a load can overwrite the warehouse."""
    entity_tables = {
        entity: raw[f"{entity}s"] for entity in ("customer", "product", "seller")
    }
    return union_all(
        [key_checks(entity_tables), _translation_check(raw), fact_source_checks(raw)]
    )


def star_key_checks(star: Star) -> DataFrame:
    """Check for duplicate dimension keys and orphaned foreign keys in the fact table."""
    dimensions = {entity: star.dimension(f"dim_{entity}") for entity in ENTITIES}
    return key_checks(dimensions, star.fact(*(f"{entity}_id" for entity in ENTITIES)))


def constraint_report(star: Star, items: DataFrame) -> DataFrame:
    """Report primary key, foreign key and grain violations for a star built from ``items``."""
    # Include an order column so that duplicate orders show up as duplicate lines.
    lines = star.fact(*LINE_KEY, "customer_id")
    # The date dimension is generated, so it cannot contain duplicate dates.
    key_results = star_key_checks(star).filter(col("check_name") != "date_pk")
    count_diff = null_to_zero(F.sum("n_rows")) - items.agg(count("*")).scalar()
    return with_check_status(
        union_all([key_results, _line_checks(lines, row_count=F.abs(count_diff))])
    )


def _translation_check(raw: RawTables) -> DataFrame:
    products = raw["products"]
    translation = raw["category_translation"]
    return fanout_check(
        "translation_join", products, translation, "product_category_name"
    )


def _line_checks(lines: DataFrame, **extra_checks: Column) -> DataFrame:
    n_rows = col("n_rows")
    return violations(
        count_rows_per_key(lines, *LINE_KEY),
        line_key=F.sum(n_rows - 1),
        order_id_not_null=F.sum(when(col("order_id").isNull(), n_rows)),
        **extra_checks,
    )
