"""Merge a change feed of full order records into the stored orders and fact tables.

Updates can be late or duplicated. The latest ``updated_at`` wins, with ties broken by the highest
``update_id``, so the result does not depend on how the feed is batched, ordered or replayed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, struct

from marketloom.operators.calendar import build_date_spine
from marketloom.operators.ranking import top_n_per_group
from marketloom.schemas import FACT_ORDER_ITEM, ORDER_UPDATES, ORDERS
from marketloom.sources.merged import MergedTable
from marketloom.sources.scratch import materialize
from marketloom.sources.store import TableStore
from marketloom.warehouse.dimensions import with_date_parts
from marketloom.warehouse.fact import HEADER_COLUMNS, join_to_lines, order_headers
from marketloom.warehouse.star import FACT_TABLE, StoredStar, with_purchase_month

VERSION_COLUMNS = ("updated_at", "update_id")


def order_table(store: TableStore, name: str = "orders") -> MergedTable:
    """Return an orders table that tracks the version of each order's last update."""
    return MergedTable(store, name, {**ORDERS, **ORDER_UPDATES}, key=["order_id"])


def store_orders(store: TableStore, orders: DataFrame) -> MergedTable:
    """Overwrite the stored orders. Their versions start as null, so any update supersedes them."""
    table = order_table(store)
    table.replace(orders.withColumns(dict.fromkeys(VERSION_COLUMNS, lit(None))))
    return table


def merge_orders(table: MergedTable, updates: DataFrame) -> None:
    """Upsert a batch into an :func:`order_table`, writing only versions newer than those stored."""
    latest = top_n_per_group(
        updates, ["order_id"], [desc(column) for column in VERSION_COLUMNS], 1
    )
    # Any update supersedes an unversioned order. Filter those out so Parquet statistics can be
    # used to skip their files.
    stored_versions = (
        table.read()
        .filter(col("update_id").isNotNull())
        .select("order_id", struct(*VERSION_COLUMNS).alias("_stored"))
    )
    is_newer = col("_stored").isNull() | (struct(*VERSION_COLUMNS) > col("_stored"))
    table.upsert(latest.join(stored_versions, "order_id", "left").filter(is_newer))


def merge_into_fact(star: StoredStar, updates: DataFrame) -> None:
    """Merge a batch of order updates into the fact table, writing only changed lines.

    Order versions are tracked across batches, so a late-arriving update cannot overwrite a newer
    one. Every step is idempotent, so an interrupted merge can safely be rerun.
    """
    star.require(FACT_TABLE, *FACT_ORDER_ITEM)
    versions = order_table(star.store, "order_versions")
    merge_orders(versions, updates)
    updated_ids = updates.select("order_id").distinct()
    headers = materialize(
        order_headers(versions.read().join(updated_ids, "order_id", "left_semi"))
    )
    extend_calendar(star, headers)

    header = struct(*HEADER_COLUMNS)
    stored = star.fact().withColumn("_stored", header).drop(*HEADER_COLUMNS)
    changed = join_to_lines(stored, [headers], "inner").filter(header != col("_stored"))
    star.lines.upsert(with_purchase_month(changed))


def extend_calendar(star: StoredStar, df: DataFrame) -> None:
    """Extend the stored date dimension to cover every ``date_id`` in ``df`` without gaps."""
    existing = star.calendar.read().select("date_id")
    date_spine = build_date_spine(
        existing.union(df.select("date_id")), col("date_id"), "date_id"
    )
    star.calendar.upsert(
        with_date_parts(date_spine.join(existing, "date_id", "left_anti"))
    )
