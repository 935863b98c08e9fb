import logging
from datetime import datetime, timedelta

import pytest

from marketloom.audit import quality, reconciliation
from marketloom.operators.cleaning import clean_table, normalize_names
from marketloom.operators.keys import (
    IntegrityError,
    duplicate_keys,
    join_fanout,
    key_checks,
    lookup,
    uniqueness,
    warn_of_duplicates,
)
from marketloom.schemas import ORDER_ITEMS, ORDER_PAYMENTS, ORDERS
from tests.support import create_df, collect_rows


def create_keys_df(spark, *values, name="k"):
    return create_df(spark, [(value,) for value in values], {name: "string"})


def test_single_null_key_is_not_a_duplicate_but_fails_uniqueness(spark):
    df = create_keys_df(spark, "a", "b", None)
    assert not warn_of_duplicates(duplicate_keys(df, "k"))
    assert collect_rows(uniqueness(df, "k")) == [(3, 2, 1, "FAIL")]


def test_duplicates_are_logged_with_five_examples(spark, caplog):
    assert warn_of_duplicates(
        duplicate_keys(create_keys_df(spark, *"abcdefg" * 2, None, None, None), "k")
    )
    assert "k has 9 repeats, such as ['None', 'a', 'b', 'c', 'd']" in caplog.text


def test_missing_key_column_raises(spark):
    with pytest.raises(KeyError, match="order_id"):
        duplicate_keys(create_keys_df(spark, "a"), "order_id")


def test_join_fanout_matches_left_join_row_count(spark):
    left = create_keys_df(spark, *"aabc", None)
    right = create_keys_df(spark, *"aaabzz", None, None)
    joined_count = left.join(right, "k", "left").count()
    assert collect_rows(join_fanout(left, right, "k")) == [(5, joined_count, 1, "FAIL")]


def test_lookup_raises_only_on_matched_duplicate_keys(spark):
    assert (
        lookup(create_keys_df(spark, *"ab"), create_keys_df(spark, *"azz"), "k").count()
        == 2
    )
    with pytest.raises(IntegrityError):
        lookup(create_keys_df(spark, *"ab"), create_keys_df(spark, *"aa"), "k")


def test_key_checks_count_violating_rows_and_allow_null_foreign_keys(spark):
    parents = {"thing": create_keys_df(spark, *"aaab", name="thing_id")}
    child = create_keys_df(spark, *"axxy", None, name="thing_id")
    assert dict(collect_rows(key_checks(parents, child))) == {
        "thing_pk": 2,
        "thing_fk": 3,
    }


def test_delivery_bounds_are_inclusive(spark, store, caplog):
    order_ts = datetime(2024, 1, 1)
    delivery_times = {
        days: order_ts + timedelta(days) for days in (-0.5, 0, 90, 90.5)
    } | {None: None}
    rows = [
        (str(days), "c", "delivered", order_ts, ts)
        for days, ts in delivery_times.items()
    ]
    orders = create_df(
        spark, [*rows, ("padded", "c", "delivered ", order_ts, order_ts)], ORDERS
    )

    anomalies = quality.delivery_anomalies(orders).select(
        "order_id", "anomaly", "pct_of_delivered"
    )
    assert sorted(collect_rows(anomalies)) == [
        ("-0.5", "negative", 20),
        ("90.5", "too_long", 20),
    ]
    with caplog.at_level(logging.INFO, "marketloom"):
        quality.save_valid_deliveries(orders, store)
        valid_df = quality.save_valid_deliveries(orders, store)
    assert sorted(row.delivery_days for row in valid_df.collect()) == [0, 90]
    assert "kept 2 of 5 delivered orders" in caplog.text


def test_discrepancy_of_exactly_ten_percent_is_not_a_mismatch(spark):
    totals = {"a": (100, 110), "b": (100, 111), "c": (0, 5)}
    items = create_df(
        spark, [(o, 1, "p", "s", due, 0) for o, (due, _) in totals.items()], ORDER_ITEMS
    )
    payments = create_df(
        spark, [(o, "x", 1, paid) for o, (_, paid) in totals.items()], ORDER_PAYMENTS
    )
    reconciled = reconciliation.reconcile(items, payments).orderBy("order_id")
    assert collect_rows(reconciled.select("discrepancy_pct", "is_mismatch")) == [
        (10, False),
        (11, True),
        (0, False),
    ]


def test_clean_table_renames_trims_parses_and_is_idempotent(spark):
    rows = [("\t a b\xa0", " 2024-01-02 "), (None, "never")]
    raw = create_df(spark, rows, {"Some Note": "string", "Ship Date": "string"})
    cleaned = clean_table(raw, parse_times=True)
    assert cleaned.columns == ["some_note", "ship_date"]
    assert collect_rows(cleaned) == [("a b", datetime(2024, 1, 2)), (None, None)]
    assert collect_rows(clean_table(cleaned, parse_times=True)) == collect_rows(cleaned)


def test_normalize_names_raises_on_column_name_collision(spark):
    with pytest.raises(ValueError, match="unit_price"):
        normalize_names(
            spark.range(1).selectExpr("1 AS `Unit Price`", "2 AS `unit-price`")
        )
