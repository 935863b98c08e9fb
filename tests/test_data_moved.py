"""Test that refresh steps keep shuffle and write volumes low while returning exact results."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketloom.operators.keys import duplicate_keys, key_checks, uniqueness
from marketloom.operators.profiling import column_profile
from marketloom.sources.store import TableStore
from tests.support import collect_rows, measure_shuffle_bytes

N_IDS = 20_000
ID_BYTES = 64

CHECKS = {
    "uniqueness": (lambda df: uniqueness(df, "order_id").select("n_distinct"), N_IDS),
    "duplicate_keys": (
        lambda df: duplicate_keys(df, "order_id").agg(F.sum("repeats")),
        8,
    ),
    "key_checks": (lambda df: key_checks({"order": df}).select("violations"), 8),
    "column_profile": (
        lambda df: column_profile({"orders": df}).select("n_unique"),
        N_IDS,
    ),
}


def orders(spark):
    """Build a DataFrame of 64-character order IDs with seven duplicated IDs and two nulls."""
    order_id_expr = f"if(id < 0, NULL, sha2(string(id % {N_IDS}), 256)) AS order_id"
    return spark.range(-2, N_IDS + 7, numPartitions=2).selectExpr(order_id_expr)


@pytest.mark.parametrize("check, expected", CHECKS.values(), ids=CHECKS)
def test_unique_ids_are_not_shuffled(unmerged, check, expected):
    actual = []
    shuffle_bytes = measure_shuffle_bytes(
        unmerged, lambda: actual.extend(collect_rows(check(orders(unmerged))))
    )
    assert actual == [(expected,)]
    assert shuffle_bytes < N_IDS * ID_BYTES / 3


@pytest.mark.parametrize("check, expected", CHECKS.values(), ids=CHECKS)
def test_hash_collisions_do_not_affect_results(spark, monkeypatch, check, expected):
    xxhash64 = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *cols: xxhash64(xxhash64(*cols) % N_IDS))
    assert collect_rows(check(orders(spark))) == [(expected,)]


def test_duplicate_keys_respects_collation(spark):
    names = spark.sql(
        "SELECT name COLLATE UTF8_LCASE AS name FROM VALUES 'a', 'A', 'b' AS t(name)"
    )
    assert collect_rows(duplicate_keys(names, "name").select("n_rows")) == [(2,)]


def test_store_compresses_ids_unless_session_overrides_codec(spark, tmp_path):
    def measure_written_bytes(session, name):
        store = TableStore(session, tmp_path)
        store.write(name, orders(session))
        return sum(
            part.stat().st_size for part in Path(store.path(name)).glob("*.parquet")
        )

    assert measure_written_bytes(spark, "by_default") < 0.6 * N_IDS * ID_BYTES
    uncompressed_session = spark.newSession()
    uncompressed_session.conf.set("spark.sql.parquet.compression.codec", "none")
    assert measure_written_bytes(uncompressed_session, "by_choice") > N_IDS * ID_BYTES
