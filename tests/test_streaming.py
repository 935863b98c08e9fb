"""Streaming results must match batch results regardless of arrival order or restarts."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marketloom import catalog
from marketloom.sources.raw import RawTables
from marketloom.sources.store import TableStore
from marketloom.streaming import jobs
from marketloom.streaming.runner import STATE_STORE_CONFIG, read_stream
from marketloom.warehouse.star import (
    FACT_TABLE,
    DerivedStar,
    StoredStar,
    with_purchase_month,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)

STREAMED_TABLES = {
    "stream_fact_append": ["order_items"],
    "stream_order_state": ["order_updates"],
    "stream_rolling_revenue": ["order_payments"],
    "stream_monthly_active": ["market_orders"],
    "stream_payment_reconciliation": ["order_items", "order_payments"],
    "stream_rfm_metrics": ["market_orders"],
}


def feed_in_three_runs(spark, source, name, folder):
    """Run the stream on a third of the shuffled rows at a time, replaying the second batch."""
    input_dir = folder / "inbox"
    output_dir = folder / "output"
    tables = STREAMED_TABLES[name]
    shutil.copytree(
        source, input_dir, ignore=lambda *_: [f"{table}.parquet" for table in tables]
    )
    for run in range(3):
        for table in tables:
            rows = pq.read_table(Path(source, f"{table}.parquet"))
            indices = random.Random(table).sample(range(len(rows)), len(rows))
            (input_dir / f"{table}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                rows.take(indices[run::3]),
                input_dir / f"{table}.parquet" / f"{run}.parquet",
            )
        result_df = catalog.queries()[name](spark, str(input_dir), str(output_dir))
        if run == 1:
            # Simulate a crash between writing the batch and committing it to the checkpoint.
            commit_files = list(output_dir.glob("*_progress/commits/*1*"))
            assert commit_files
            for commit_file in commit_files:
                commit_file.unlink()
    return result_df.columns, collect_rows(result_df)


@pytest.fixture(scope="module")
def resumed(spark, messy, tmp_path_factory):
    with ThreadPoolExecutor(len(STREAMED_TABLES)) as pool:
        yield {
            name: pool.submit(
                feed_in_three_runs,
                spark.newSession(),
                messy,
                name,
                tmp_path_factory.mktemp(name),
            )
            for name in STREAMED_TABLES
        }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_sql_after_out_of_order_and_replayed_batches(
    resumed, messy, name
):
    assert_matches_sql(*resumed[name].result(), catalog.sql_definitions()[name], messy)


@pytest.mark.parametrize("session", ["spark", "unmerged"])
def test_stream_appends_missing_lines_to_partially_loaded_fact(
    request, session, messy, tmp_path
):
    spark = request.getfixturevalue(session)
    store = TableStore(spark, tmp_path)
    raw = RawTables.from_parquet(spark, messy)
    derived = DerivedStar(raw)
    stored = StoredStar(store)
    stored.replace("dim_date", derived.table("dim_date").filter("year = 2023"))
    stored.replace(FACT_TABLE, derived.fact().filter("year(date_id) = 2023"))

    jobs.append_lines(read_stream(spark, messy, "order_items"), raw, store)
    for table in (FACT_TABLE, "dim_date"):
        assert_same_rows(
            collect_rows(stored.table(table)), collect_rows(derived.table(table))
        )


def test_fact_created_by_stream_supports_sql_and_partition_pruning(spark, messy, store):
    catalog.queries()["stream_fact_append"](spark, messy, store.root)
    star = StoredStar(store)
    star.require(FACT_TABLE, "order_id", "price")
    march_filter = "purchase_month = DATE '2023-03-01'"
    march_df = spark.sql(star.lines.as_sql()).filter(march_filter)
    expected_df = with_purchase_month(
        DerivedStar.from_parquet(spark, messy).fact()
    ).filter(march_filter)
    assert_same_rows(collect_rows(march_df), collect_rows(expected_df))
    assert "PartitionFilters: [isnotnull(purchase_month" in get_physical_plan(march_df)
    assert "EqualTo(purchase_month" in get_physical_plan(march_df)


def test_unconfigured_session_uses_rocksdb_state_store(spark, messy, store):
    session = spark.newSession()
    assert all(session.conf.get(key, None) is None for key in STATE_STORE_CONFIG)
    catalog.queries()["stream_order_state"](session, messy, store.root)
    assert "RocksDB" in Path(store.root, "order_state_progress/offsets/0").read_text()


def test_backlog_is_processed_in_size_limited_batches(spark, messy, store, tmp_path):
    input_dir = tmp_path / "order_updates.parquet"
    input_dir.mkdir()
    for file_index in range(3):
        shutil.copy(Path(messy, input_dir.name), input_dir / f"{file_index}.parquet")
    updates_stream = read_stream(spark, tmp_path, "order_updates", bytes_per_batch=1)
    state_df = jobs.track_order_state(updates_stream, store).read()
    assert len(list(Path(store.root).glob("order_state_progress/commits/[0-9]"))) == 3
    reference_sql = catalog.sql_definitions()["stream_order_state"]
    assert_matches_sql(state_df.columns, collect_rows(state_df), reference_sql, messy)


def test_running_stream_processes_new_files(spark, messy, tmp_path):
    session = spark.newSession()
    payments = read_stream(session, tmp_path, "order_payments")
    lines = read_stream(session, messy, "order_items")
    store = TableStore(session, tmp_path / "store")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.track_reconciliation, lines, payments, store, "100 milliseconds"
        )
        while not (session.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = session.streams.active
        try:
            query.processAllAvailable()
            (tmp_path / "order_payments.parquet").hardlink_to(
                Path(messy, "order_payments.parquet")
            )
            # Wait twice: a trigger that listed files just before this one arrived can end the first wait.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    result_df = future.result().read()
    reference_sql = catalog.sql_definitions()["stream_payment_reconciliation"]
    assert_matches_sql(result_df.columns, collect_rows(result_df), reference_sql, messy)


def test_read_stream_raises_on_missing_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_stream(spark, tmp_path / "absent", "order_items")
