"""Validate and load order lines, quarantining those that violate the warehouse's rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, nullif, when

from marketloom.functions.orders import (
    MAX_DELIVERY_DAYS,
    MIN_DELIVERY_DAYS,
    delivery_days,
    is_delivered,
)
from marketloom.operators.frames import union_all
from marketloom.operators.keys import IntegrityError
from marketloom.schemas import FACT_ORDER_ITEM, conform_to_schema
from marketloom.sources.raw import RawTables
from marketloom.sources.scratch import materialize, scratch_scope
from marketloom.sources.store import TableStore, append_parquet_files
from marketloom.warehouse.star import DerivedStar

CHECKED_FACT = "fact_order_item_checked"
QUARANTINE_TABLE = "fact_order_item_quarantine"


def load_with_quarantine(raw: RawTables, store: TableStore) -> DataFrame:
    """Overwrite the checked fact and quarantine tables and return their union with an ``outcome``.

    Both tables are swapped in together. Raises ``IntegrityError`` if their combined row count
    differs from the number of source order lines.
    """
    is_valid = col("reasons").isNull()
    with scratch_scope(), store.replacing(QUARANTINE_TABLE) as quarantine_path:
        validated = materialize(with_rule_violations(raw))
        append_parquet_files(validated.filter(~is_valid), quarantine_path)
        store.write(CHECKED_FACT, validated.filter(is_valid).drop("reasons"))

    quarantine_schema = {**FACT_ORDER_ITEM, "reasons": "string"}
    stored = union_all(
        [
            store.read(CHECKED_FACT, FACT_ORDER_ITEM),
            store.read(QUARANTINE_TABLE, quarantine_schema),
        ]
    )
    stored_count = stored.count()
    source_count = raw["order_items"].count()
    if stored_count != source_count:
        raise IntegrityError(
            f"{stored_count} lines are stored, but {source_count} arrived"
        )
    return stored.withColumn(
        "outcome", when(is_valid, "loaded").otherwise("quarantined")
    )


def with_rule_violations(raw: RawTables) -> DataFrame:
    """Return the fact table with ``reasons``: each line's violated rules, alphabetized, or null.

    Null ids and timestamps are not violations. The violating ids are materialized first. There are
    usually few, in which case Spark broadcasts them and no rule requires shuffling the lines.
    """
    orders = raw["market_orders"]
    items = raw["order_items"]

    def find_orphan_keys(df: DataFrame, entity: str) -> DataFrame:
        key = f"{entity}_id"
        return df.select(key).distinct().join(raw[f"{entity}s"], key, "left_anti")

    is_out_of_range = ~delivery_days().between(MIN_DELIVERY_DAYS, MAX_DELIVERY_DAYS)
    invalid_ids_by_rule = {
        "customer_fk": find_orphan_keys(orders, "customer"),
        "delivery_window": orders.filter(is_delivered() & is_out_of_range).select(
            "order_id"
        ),
        "product_fk": find_orphan_keys(items, "product"),
        "seller_fk": find_orphan_keys(items, "seller"),
    }
    lines = conform_to_schema(DerivedStar(raw).fact(), FACT_ORDER_ITEM)
    for rule, ids in invalid_ids_by_rule.items():
        lines = lines.join(
            materialize(ids).withColumn(rule, lit(rule)), ids.columns, "left"
        )
    reasons = nullif(concat_ws(",", *sorted(invalid_ids_by_rule)), lit(""))
    return lines.select(*FACT_ORDER_ITEM, reasons.alias("reasons"))
