"""Streaming jobs. Each takes its input streams and a store, and returns the table it maintains.

Jobs that need a static table join it per micro-batch and keep their aggregates in stored tables
rather than streaming state. The batch is first aggregated to one row per join key and materialized,
so it is read once, has no hot keys, and can be broadcast for the join if it is small.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    struct,
    when,
)

from marketloom.functions.dates import truncate_to_month
from marketloom.functions.numeric import money_sum, null_to_zero
from marketloom.functions.orders import (
    is_delivered,
    is_payment_mismatch,
    line_total,
    purchase_date,
    purchase_month,
)
from marketloom.operators.calendar import explode_trailing_windows
from marketloom.operators.frames import union_all
from marketloom.reports.kpis import ROLLING_DAYS
from marketloom.rfm.metrics import FACT_COLUMNS, CUSTOMER_KEY, buyer_totals
from marketloom.schemas import MONEY, ORDER_UPDATES
from marketloom.sources.merged import MergedTable
from marketloom.sources.raw import RawTables
from marketloom.sources.scratch import materialize
from marketloom.sources.store import TableStore
from marketloom.streaming.runner import deduplicate_stream, upsert_stream
from marketloom.warehouse.fact import order_headers
from marketloom.warehouse.star import DerivedStar, StoredStar, with_purchase_month
from marketloom.warehouse.updates import VERSION_COLUMNS, extend_calendar

# Column holding the ID of the last batch merged into a stored aggregate.
BATCH = "batch"


def append_lines(
    lines: DataFrame, raw: RawTables, store: TableStore, every: str | None = None
) -> MergedTable:
    """Enrich incoming order lines from ``raw`` and upsert them into the fact table in ``store``."""
    star = StoredStar(store)
    if store.exists(star.calendar.name):
        extend_calendar(star, order_headers(raw["market_orders"]))

    def build_fact_rows(batch_df: DataFrame, _: int) -> DataFrame:
        items = materialize(batch_df, store.spark)
        tables = _filter_to_batch_orders(
            items, raw, "market_orders", "order_payments", "order_reviews"
        )
        batch_star = DerivedStar(RawTables.of({**tables, "order_items": items}))
        return with_purchase_month(batch_star.fact())

    return upsert_stream(star.lines, lines, build_fact_rows, every)


def lines_by_month(fact: DataFrame) -> DataFrame:
    """Summarize a fact table by purchase month to show its completeness."""
    return fact.groupBy(truncate_to_month("date_id").alias("month_start")).agg(
        count("*").alias("n_items"),
        count_distinct("order_id").alias("n_orders"),
        money_sum("price").alias("revenue"),
        count("payment_value").alias("n_paid"),
        count("review_score").alias("n_reviewed"),
    )


def track_order_state(
    updates: DataFrame, store: TableStore, every: str | None = None
) -> MergedTable:
    """Maintain the latest version and distinct version count for each order."""
    value_cols = [column for column in ORDER_UPDATES if column != "order_id"]
    version = struct(
        *VERSION_COLUMNS,
        *(column for column in value_cols if column not in VERSION_COLUMNS),
    )
    state = (
        deduplicate_stream(updates, "update_id")
        .groupBy("order_id")
        .agg(F.max(version).alias("newest"), count("*").alias("n_versions"))
        .select(
            "order_id", *(f"newest.{column}" for column in value_cols), "n_versions"
        )
    )
    return upsert_stream(
        _build_merged_table(store, "order_state", state, "order_id"), state, every=every
    )


def track_monthly_active(
    orders: DataFrame, customers: DataFrame, store: TableStore, every: str | None = None
) -> MergedTable:
    """Maintain exact monthly counts of orders and distinct buyers."""
    monthly_schema = {
        "month": "date",
        "n_orders": "bigint",
        "mac": "bigint",
        BATCH: "bigint",
    }
    monthly = MergedTable(store, "monthly_active", monthly_schema, ["month"])
    key_schema = {"month": "date", CUSTOMER_KEY: "string"}
    buyers = MergedTable(
        store,
        "monthly_buyers",
        key_schema | {BATCH: "bigint"},
        list(key_schema),
        ["month"],
    )

    def compute_monthly_counts(batch_df: DataFrame, batch_id: int) -> DataFrame:
        dated_orders = batch_df.filter(col("order_purchase_timestamp").isNotNull())
        per_customer = dated_orders.groupBy(
            purchase_month().alias("month"), "customer_id"
        ).count()
        order_counts = materialize(
            materialize(per_customer, store.spark)
            .join(customers.select("customer_id", CUSTOMER_KEY), "customer_id")
            .groupBy(*key_schema)
            .agg(F.sum("count").alias("n_orders"))
        )
        # Exclude rows written by this batch so that a replay counts the same buyers as new.
        prior_buyers = buyers.read().filter(col(BATCH) != batch_id)
        existing_buyers = prior_buyers.join(order_counts, list(key_schema), "left_semi")
        new_buyers = materialize(
            order_counts.dropna(subset=CUSTOMER_KEY)
            .join(existing_buyers, list(key_schema), "left_anti")
            .select(*key_schema)
        )
        buyers.upsert(new_buyers.withColumn(BATCH, lit(batch_id)))
        batch_totals = (
            union_all([order_counts.drop(CUSTOMER_KEY), new_buyers])
            .groupBy("month")
            .agg(F.sum("n_orders").alias("n_orders"), count(CUSTOMER_KEY).alias("mac"))
        )
        return _merge_batch_aggregates(monthly, batch_totals, batch_id)

    return upsert_stream(monthly, orders, compute_monthly_counts, every)


def track_rolling_revenue(
    payments: DataFrame, orders: DataFrame, store: TableStore, every: str | None = None
) -> MergedTable:
    """Maintain the payment count and total for each day with payments in its trailing 30 days."""
    base_schema = {"d": "date", "n_payments": "bigint"}
    daily = MergedTable(
        store, "daily_revenue", base_schema | {"paid": MONEY, BATCH: "bigint"}, ["d"]
    )
    rolling = MergedTable(
        store, "rolling_revenue", base_schema | {"rolling_30d_revenue": MONEY}, ["d"]
    )
    dates = orders.select("order_id", purchase_date().alias("d")).filter(
        col("d").isNotNull()
    )

    def upsert_daily_totals(batch_df: DataFrame, batch_id: int) -> None:
        per_order = (
            batch_df.filter(col("payment_value").isNotNull())
            .groupBy("order_id")
            .agg(count("*").alias("n"), money_sum("payment_value").alias("amount"))
        )
        batch_totals = (
            materialize(per_order, store.spark)
            .join(dates, "order_id")
            .groupBy("d")
            .agg(F.sum("n").alias("n_payments"), money_sum("amount").alias("paid"))
        )
        daily.upsert(_merge_batch_aggregates(daily, batch_totals, batch_id))

    def compute_rolling_totals(batch_df: DataFrame, batch_id: int) -> DataFrame:
        upsert_daily_totals(batch_df, batch_id)
        return (
            explode_trailing_windows(daily.read(), "d", ROLLING_DAYS)
            .groupBy("d")
            .agg(
                F.sum("n_payments").alias("n_payments"),
                money_sum("paid").alias("rolling_30d_revenue"),
                F.max(BATCH).alias("last_changed"),
            )
            .filter(col("last_changed") == batch_id)
        )

    return upsert_stream(rolling, payments, compute_rolling_totals, every)


def track_reconciliation(
    lines: DataFrame, payments: DataFrame, store: TableStore, every: str | None = None
) -> MergedTable:
    """Maintain each order's billed total, paid total and reconciliation status.

    The two streams are unioned and aggregated rather than joined, so the state is one row per
    order and arrival order does not matter.
    """
    amounts = union_all(
        [
            lines.select("order_id", null_to_zero(line_total()).alias("item_total")),
            payments.select(
                "order_id", null_to_zero("payment_value").alias("payment_total")
            ),
        ]
    )
    status = (
        when(col("item_total").isNull(), "awaiting_items")
        .when(col("payment_total").isNull(), "awaiting_payment")
        .when(is_payment_mismatch(), "mismatch")
        .otherwise("ok")
    )
    order_totals = (
        amounts.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            *(
                money_sum(column).alias(column)
                for column in ("item_total", "payment_total")
            )
        )
        .withColumn("status", status)
    )
    return upsert_stream(
        _build_merged_table(store, "payment_status", order_totals, "order_id"),
        order_totals,
        every=every,
    )


def track_buyer_totals(
    orders: DataFrame, raw: RawTables, store: TableStore, every: str | None = None
) -> MergedTable:
    """Maintain each buyer's last purchase date, delivered order count and total spend."""
    metric_schema = {
        "last_purchase_date": "date",
        "frequency": "bigint",
        "monetary": MONEY,
    }
    schema = {CUSTOMER_KEY: "string", **metric_schema, BATCH: "bigint"}
    buyers = MergedTable(store, "buyer_totals", schema, [CUSTOMER_KEY])

    def compute_buyer_totals(batch_df: DataFrame, batch_id: int) -> DataFrame:
        delivered_orders = materialize(batch_df.filter(is_delivered()), store.spark)
        tables = _filter_to_batch_orders(
            delivered_orders, raw, "order_items", "order_payments"
        )
        batch_tables = RawTables.of({**tables, "market_orders": delivered_orders})
        per_customer = buyer_totals(
            DerivedStar(batch_tables).orders(*FACT_COLUMNS), "customer_id"
        )
        batch_totals = (
            materialize(per_customer)
            .join(
                raw["customers"].select("customer_id", CUSTOMER_KEY).dropna(),
                "customer_id",
            )
            .groupBy(CUSTOMER_KEY)
            .agg(
                F.max("last_purchase_date").alias("last_purchase_date"),
                F.sum("frequency").alias("frequency"),
                money_sum("monetary").alias("monetary"),
            )
        )
        return _merge_batch_aggregates(
            buyers, batch_totals, batch_id, last_purchase_date=greatest
        )

    return upsert_stream(buyers, orders, compute_buyer_totals, every)


def _filter_to_batch_orders(
    batch_df: DataFrame, raw: RawTables, *table_names: str
) -> dict[str, DataFrame]:
    """Filter the named tables to the batch's order IDs before any further processing."""
    order_ids = materialize(batch_df.select("order_id").distinct())
    return {
        name: raw[name].join(order_ids, "order_id", "left_semi") for name in table_names
    }


def _merge_batch_aggregates(
    table: MergedTable,
    batch_totals: DataFrame,
    batch_id: int,
    **merge_funcs: Callable[[Column, Column], Column],
) -> DataFrame:
    """Merge a batch's aggregates with those in ``table`` and return the rows to upsert.

    Measures are summed unless overridden in ``merge_funcs``. Rows already updated by this batch
    are skipped, which makes replays idempotent.
    """
    keys, batch_totals = list(table.key), materialize(batch_totals)
    measures = [name for name in batch_totals.columns if name not in keys]
    stored_totals = (
        table.read()
        .join(batch_totals, keys, "left_semi")
        .select(*keys, struct("*").alias("before"))
    )

    def merge_measure(name: str) -> Column:
        merged = merge_funcs.get(name, operator.add)(col("before")[name], col(name))
        return coalesce(merged, name).alias(name)

    return (
        batch_totals.join(stored_totals, keys, "left")
        .filter(~col("before")[BATCH].eqNullSafe(batch_id))
        .select(*keys, *map(merge_measure, measures), lit(batch_id).alias(BATCH))
    )


def _build_merged_table(
    store: TableStore, name: str, rows: DataFrame, key: str
) -> MergedTable:
    return MergedTable(store, name, dict(rows.dtypes), [key])
