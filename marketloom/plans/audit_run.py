"""Audit pipeline that writes every profile and finding as a table, plus the cleaned snapshot."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from marketloom.audit import exploration, quality, reconciliation
from marketloom.audit.exploration import ORDER_FEATURES
from marketloom.audit.scorecard import audit_scorecard
from marketloom.operators import profiling
from marketloom.operators.statistics import correlations, describe
from marketloom.sources.raw import RawTables
from marketloom.sources.store import TableStore
from marketloom.threads import map_concurrently
from marketloom.warehouse.fact import payment_totals


def run_audit(raw: RawTables, store: TableStore) -> DataFrame:
    """Write all audit reports and return the scorecard. Quality findings do not fail the run."""
    # Three reports join these per-order totals; cache them so the shuffle happens only once.
    totals = payment_totals(raw["order_payments"]).cache()
    try:
        return _run_audit(raw, store)
    finally:
        totals.unpersist()


def _run_audit(raw: RawTables, store: TableStore) -> DataFrame:
    tables = raw.marketplace()
    orders = raw["market_orders"]
    items = raw["order_items"]
    payments = raw["order_payments"]
    reviews = raw["order_reviews"]
    products = raw["products"]
    translation = raw["category_translation"]

    quality.save_valid_deliveries(orders, store)
    base_reports = _store_reports(
        store,
        column_profile=lambda: profiling.rank_by_nulls(
            profiling.column_profile(tables)
        ),
        order_features=lambda: exploration.order_features(
            items, products, payments, reviews
        ),
        payment_reconciliation=lambda: reconciliation.reconcile(items, payments),
    )
    features = base_reports["order_features"].select(*ORDER_FEATURES)
    profile = base_reports["column_profile"]
    reconciled = base_reports["payment_reconciliation"]
    quantiles = exploration.money_quantiles(items, payments)
    reports = _store_reports(
        store,
        table_summary=lambda: profiling.table_summary(tables, profile),
        money_describe=lambda: exploration.money_describe(items, payments, quantiles),
        money_histograms=lambda: exploration.money_histograms(items, payments),
        money_outliers=lambda: exploration.money_outliers(items, payments, quantiles),
        order_features_describe=lambda: describe(features),
        order_correlations=lambda: correlations(features, ORDER_FEATURES),
        reconciliation_summary=lambda: reconciliation.summarize_gaps(reconciled),
        reconciliation_histogram=lambda: reconciliation.gap_histogram(reconciled),
        purchase_window=lambda: exploration.purchase_date_range(orders),
        value_distributions=lambda: exploration.value_distributions(
            reviews, orders, payments
        ),
        top_categories=lambda: exploration.top_categories_by_items(
            items, products, translation
        ),
        top_customer_states=lambda: exploration.top_customer_states(
            tables["customers"]
        ),
        monthly_trend=lambda: exploration.monthly_trend(orders, payments),
        null_delivery_by_status=lambda: quality.null_delivery_by_status(orders),
        comment_presence=lambda: quality.comment_presence(reviews),
        key_uniqueness=lambda: quality.key_uniqueness(raw, profile),
        delivery_anomalies=lambda: quality.delivery_anomalies(orders),
        geo_granularity=lambda: quality.geo_granularity(tables["geolocation"]),
        translation_coverage=lambda: quality.translation_coverage(
            products, translation
        ),
    )
    return store.snapshot(
        "audit_scorecard", audit_scorecard(orders, base_reports | reports)
    )


def _store_reports(
    store: TableStore, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build and write the reports concurrently, and return the stored tables by name."""

    def write_report(name: str) -> DataFrame:
        return store.snapshot(name, builders[name]())

    return dict(zip(builders, map_concurrently(store.spark, write_report, builders)))
