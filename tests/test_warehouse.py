import logging
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, raise_error, when

from marketloom.operators.keys import IntegrityError
from marketloom.plans.warehouse_load import load_warehouse
from marketloom.reports import customers, delivery
from marketloom.reports.views import publish_views, query_view
from marketloom.schemas import MARKETPLACE_TABLES, ORDER_UPDATES, ORDERS, STAR_TABLES
from marketloom.sources.raw import RawTables
from marketloom.sources.store import TableStore
from marketloom.warehouse import queries, updates
from marketloom.warehouse.constraints import constraint_report
from marketloom.warehouse.star import FACT_TABLE, DerivedStar, StoredStar
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def raw(spark, messy):
    return RawTables.from_parquet(spark, messy)


@pytest.fixture(scope="module")
def loaded(spark, raw, tmp_path_factory):
    """Return a fully loaded, shared warehouse. Tests must not modify it."""
    store = TableStore(spark, tmp_path_factory.mktemp("warehouse"))
    load_warehouse(raw, store)
    return StoredStar(store)


@pytest.fixture
def stored(raw, store):
    """Return a stored star with a fact table and date dimension that a test may modify."""
    star = StoredStar(store)
    for name in ("dim_date", FACT_TABLE):
        star.replace(name, DerivedStar(raw).table(name))
    return star


def replace_tables(raw, **overrides):
    return RawTables.of({name: raw[name] for name in MARKETPLACE_TABLES} | overrides)


def out_of_order_batches(spark, raw):
    """Split the shuffled order updates into three batches and repeat one to simulate a replay."""
    update_rows = collect_rows(raw["order_updates"])
    random.Random(2).shuffle(update_rows)
    return [
        create_df(spark, update_rows[start::3], ORDER_UPDATES) for start in (2, 0, 1, 0)
    ]


@pytest.mark.parametrize("name", STAR_TABLES)
def test_stored_tables_match_derived_rows_and_declared_schema(raw, loaded, name):
    assert loaded.table(name).dtypes == list(STAR_TABLES[name].items())
    assert_same_rows(
        collect_rows(loaded.table(name)), collect_rows(DerivedStar(raw).table(name))
    )


@pytest.mark.parametrize("report", [customers.state_revenue, delivery.freight_by_lane])
def test_reports_match_for_stored_and_derived_star(raw, loaded, report):
    assert_same_rows(
        collect_rows(report(loaded)), collect_rows(report(DerivedStar(raw)))
    )


@pytest.mark.parametrize("name", STAR_TABLES)
def test_reading_table_before_initial_load_raises(store, name):
    with pytest.raises(FileNotFoundError):
        StoredStar(store).table(name)


def test_month_filter_prunes_fact_partitions(spark, loaded):
    loaded.register()
    march_df = spark.sql(
        f"SELECT price FROM {FACT_TABLE} WHERE purchase_month = DATE '2023-03-01'"
    )
    assert "PartitionFilters: [isnotnull(purchase_month" in get_physical_plan(march_df)


@pytest.mark.parametrize(
    "table, check",
    [
        ("customers", "customer_pk"),
        ("order_items", "line_key"),
        ("market_orders", "order_join"),
        ("category_translation", "translation_join"),
    ],
)
def test_duplicate_key_fails_load_before_writing(raw, store, table, check):
    with pytest.raises(IntegrityError, match=check):
        load_warehouse(
            replace_tables(raw, **{table: raw[table].union(raw[table])}), store
        )
    assert not any(store.exists(name) for name in STAR_TABLES)


def test_constraint_report_detects_fan_out_from_duplicate_order(raw):
    orders_df = raw["market_orders"]
    duplicated_raw = replace_tables(
        raw, market_orders=orders_df.union(orders_df.filter("order_id = 'o000'"))
    )
    report_df = constraint_report(DerivedStar(duplicated_raw), raw["order_items"])
    violations = dict(collect_rows(report_df.drop("status")))
    line_count = raw["order_items"].filter("order_id = 'o000'").count()
    assert violations["line_key"] == violations["row_count"] == line_count


def test_row_count_mismatch_after_write_fails_load(raw, store, monkeypatch):
    def write_with_inflated_count(name, *args):
        return TableStore.write(store, name, *args) + (name == "dim_seller")

    monkeypatch.setattr(store, "write", write_with_inflated_count)
    with pytest.raises(IntegrityError, match="dim_seller"):
        load_warehouse(raw, store)


def test_views_reflect_reloads_and_merges_from_another_session(
    spark, raw, store, caplog
):
    with caplog.at_level(logging.WARNING):
        load_warehouse(raw, store)
    assert "product_fk" in caplog.text
    dashboard_session = spark.newSession()
    publish_views(StoredStar(TableStore(dashboard_session, store.root)))
    assert dashboard_session.table("v_kpi_overview").first().total_orders > 1

    single_order_df = raw["order_items"].filter("order_id = 'o000'")
    load_warehouse(replace_tables(raw, order_items=single_order_df), store)
    assert dashboard_session.table("v_kpi_overview").first().total_orders == 1

    order_update = (
        1,
        datetime(2025, 1, 1),
        "o000",
        "c000",
        "delivered",
        datetime(2025, 6, 7),
    )
    updates.merge_into_fact(
        StoredStar(store), create_df(spark, [order_update], ORDER_UPDATES)
    )
    months_df = dashboard_session.sql("SELECT month_start FROM v_revenue_by_month")
    assert collect_rows(months_df) == [(date(2025, 6, 1),)]


def test_failed_load_leaves_tables_and_views_unchanged(spark, raw, stored):
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW lines AS {stored.lines.as_sql()}")
    original_rows = collect_rows(stored.fact())
    price = when(col("order_id") == "o000", raise_error("stop")).otherwise(col("price"))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        stored.replace(FACT_TABLE, DerivedStar(raw).fact().withColumn("price", price))
    assert_same_rows(collect_rows(stored.fact()), original_rows)
    assert spark.table("lines").count() == len(original_rows)


def test_quarantined_lines_load_once_violations_are_fixed(spark, tmp_path):
    purchased_at = datetime(2024, 1, 1)
    tables = {
        "customers": [("c",)],
        "products": [("p",)],
        "market_orders": [
            ("fine", "c", "delivered", purchased_at, purchased_at + timedelta(days=90)),
            (
                "slow",
                "?",
                "delivered",
                purchased_at,
                purchased_at + timedelta(days=90, microseconds=1),
            ),
        ],
        "order_items": [
            ("fine", 1, "p", "s"),
            ("slow", 1, "?", None),
            ("absent", 1, None, None),
        ],
    }

    def run_load(run_name, **extra_tables):
        raw_dir = write_tables(tmp_path / run_name, **tables, **extra_tables)
        return sorted(
            collect_rows(
                queries.fact_quarantine_load(spark, raw_dir, f"{tmp_path}/out")
            )
        )

    unchanged = [
        ("absent", 1, "loaded", None),
        ("slow", 1, "quarantined", "customer_fk,delivery_window,product_fk"),
    ]
    assert run_load("first") == sorted(
        [*unchanged, ("fine", 1, "quarantined", "seller_fk")]
    )
    assert run_load("mended", sellers=[("s",)]) == sorted(
        [*unchanged, ("fine", 1, "loaded", None)]
    )


def test_payments_load_registers_table_and_is_idempotent(spark, raw, messy, store):
    for _ in range(2):
        queries.fact_payments(spark, messy, store.root)
    agg_exprs = ("count(*)", "sum(payment_value)")
    assert collect_rows(
        spark.table("fact_payments").selectExpr(*agg_exprs)
    ) == collect_rows(raw["order_payments"].selectExpr(*agg_exprs))


def test_database_views_are_visible_to_other_sessions(spark, loaded):
    spark.sql("CREATE DATABASE IF NOT EXISTS dashboard")
    publish_views(loaded, "order", "dashboard")
    published_df = spark.newSession().table("dashboard.v_revenue_by_state")
    assert_same_rows(
        collect_rows(published_df),
        collect_rows(query_view(loaded, "v_revenue_by_state", "order")),
    )


def test_query_parameters_prevent_sql_injection(spark, messy):
    assert queries.warehouse_sql_query(spark, messy).count() > 0
    assert (
        queries.warehouse_sql_query(spark, messy, status="x' OR '1' = '1").count() == 0
    )


def test_orders_upsert_is_independent_of_batching(spark, raw, messy, store):
    table = updates.store_orders(store, raw["market_orders"])
    for batch_df in out_of_order_batches(spark, raw):
        updates.merge_orders(table, batch_df)
        table.compact()
    assert_same_rows(
        collect_rows(table.read()), collect_rows(queries.orders_upsert(spark, messy))
    )


def test_merged_fact_matches_full_rebuild_from_current_orders(
    spark, raw, messy, stored
):
    for batch_df in out_of_order_batches(spark, raw):
        updates.merge_into_fact(stored, batch_df)
    current_orders_df = queries.orders_upsert(spark, messy).select(*ORDERS)
    rebuilt_star = DerivedStar(replace_tables(raw, market_orders=current_orders_df))
    assert_same_rows(collect_rows(stored.fact()), collect_rows(rebuilt_star.fact()))


def test_merge_extends_date_dimension_and_is_idempotent(spark, raw, stored):
    order_update = (
        1,
        datetime(2025, 1, 1),
        "o000",
        "c000",
        "delivered",
        datetime(2025, 6, 7),
    )
    for _ in range(2):
        updates.merge_into_fact(stored, create_df(spark, [order_update], ORDER_UPDATES))

    min_date, max_date, day_count = (
        stored.dimension("dim_date")
        .select(F.min("date_id"), F.max("date_id"), count("*"))
        .first()
    )
    assert (max_date, day_count) == (date(2025, 6, 7), (max_date - min_date).days + 1)
    line_count = raw["order_items"].filter("order_id = 'o000'").count()
    assert stored.store.read(f"{FACT_TABLE}_changes").count() == line_count
