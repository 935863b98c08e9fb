"""Test that jobs avoid redundant table scans while still returning exact results."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from marketloom import catalog
from marketloom.audit import exploration, quality
from marketloom.operators.keys import (
    duplicate_keys,
    enforce_checks,
    failed_checks,
    uniqueness,
)
from marketloom.operators.ordering import SortedRows
from marketloom.operators.profiling import column_profile, table_summary
from marketloom.operators.statistics import value_counts
from marketloom.plans.audit_run import run_audit
from marketloom.schemas import MARKETPLACE_TABLES
from marketloom.sources.raw import RawTables
from marketloom.sources.store import TableStore
from marketloom.warehouse.constraints import source_checks
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_rows,
    count_input_rows,
    write_tables,
)


def test_valid_keys_are_checked_in_single_scan(spark, messy):
    raw = RawTables.from_parquet(spark, messy)
    keyed_tables = ("customers", "products", "sellers", "market_orders", "order_items")
    total_rows = sum(
        raw[name].count() for name in (*keyed_tables, "category_translation")
    )
    assert (
        count_input_rows(spark, lambda: enforce_checks(source_checks(raw)))
        < 1.1 * total_rows
    )


@pytest.mark.parametrize(
    "ids, expected",
    [
        ([], []),
        (["a", None], []),
        (["a", "", "", None, None, None], [("", 2, 1), (None, 3, 2)]),
    ],
)
def test_detects_duplicate_null_and_empty_keys(spark, ids, expected):
    df = create_df(spark, [(id_,) for id_ in ids], {"id": "string"})
    assert_same_rows(collect_rows(duplicate_keys(df, "id")), expected)


def test_source_checks_count_null_order_ids_and_duplicate_keys(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        order_items=[(None, 1), (None, 1), (None, 2), ("o1", 1), ("o1", 2)],
        market_orders=[("o1",), ("o1",)],
        customers=[("c1",), ("c1",), (None,)],
    )
    violations = failed_checks(source_checks(RawTables.from_parquet(spark, folder)))
    assert violations == {
        "order_id_not_null": 3,
        "line_key": 1,
        "order_join": 2,
        "customer_pk": 1,
    }


def test_collect_at_reads_only_parquet_pages_with_requested_positions(spark):
    session = spark.newSession()
    n_rows = 30_000
    positions = [1, 2500, 7500, 10_000]
    session.conf.set("parquet.page.row.count.limit", "200")
    sorted_rows = SortedRows(
        session.range(n_rows).withColumn("g", col("id") % 3), ["id"], ["g"]
    )
    actual = {}
    rows_read = count_input_rows(
        session, lambda: actual.update(sorted_rows.collect_at(lambda _: positions))
    )
    assert {
        group: [row.id for row in selected.rows]
        for (group,), selected in actual.items()
    } == {
        group: [3 * (position - 1) + group for position in positions]
        for group in range(3)
    }
    assert rows_read < 1.2 * n_rows


@pytest.fixture(scope="module")
def audited(spark, messy, tmp_path_factory):
    """Audit the messy tables after adding three duplicate rows and two all-null rows to each."""
    invalid_tables = {}
    for name in MARKETPLACE_TABLES:
        rows = pq.read_table(f"{messy}/{name}.parquet").to_pylist()
        invalid_tables[name] = [*rows, *rows[:3], {}, {}]
    folder = write_tables(tmp_path_factory.mktemp("broken"), **invalid_tables)
    raw = RawTables.from_parquet(spark, folder)
    store = TableStore(spark, tmp_path_factory.mktemp("audit"))
    passes = count_input_rows(spark, lambda: run_audit(raw, store)) / sum(
        map(len, invalid_tables.values())
    )
    return SimpleNamespace(folder=folder, raw=raw, store=store, passes=passes)


def test_audit_reports_share_table_scans(audited):
    assert audited.passes < 8.5


def test_audit_reports_match_standalone_reports(audited):
    raw = audited.raw
    standalone_reports = {
        "table_summary": table_summary(raw.marketplace()),
        "key_uniqueness": quality.key_uniqueness(raw),
        "money_describe": exploration.money_describe(
            raw["order_items"], raw["order_payments"]
        ),
        "money_outliers": exploration.money_outliers(
            raw["order_items"], raw["order_payments"]
        ),
    }
    for name, expected_df in standalone_reports.items():
        stored_df = audited.store.read(name)
        assert stored_df.dtypes == expected_df.dtypes
        assert_same_rows(collect_rows(stored_df), collect_rows(expected_df))


def test_scorecard_counts_null_and_duplicate_keys(audited):
    scorecard = audited.store.read("audit_scorecard")
    definition = catalog.sql_definitions()["quality_audit_run"]
    assert_matches_sql(
        scorecard.columns, collect_rows(scorecard), definition, audited.folder
    )


def test_empty_table_profile_yields_zero_counts(spark, store):
    tables = {"things": create_df(spark, [], {"id": "string", "size": "double"})}
    profile = store.snapshot("profile", column_profile(tables))
    assert collect_rows(table_summary(tables, profile)) == [("things", 0, 2, 0)]
    assert collect_rows(uniqueness(tables["things"], "id", profile=profile)) == [
        (0, 0, 0, "PASS")
    ]


def test_value_counts_and_totals_use_single_scan(spark, store):
    rows = [("a",), ("a",), ("",), (None,), (None,)]
    df = store.snapshot("things", create_df(spark, rows, {"kind": "string"}))
    actual = []
    assert count_input_rows(
        spark, lambda: actual.extend(collect_rows(value_counts(df, "kind")))
    ) == len(rows)
    assert sorted(actual) == [("", 1, 3, 5), ("a", 2, 3, 5)]
