import sys
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from marketloom.functions.columns import cap, recode
from marketloom.functions.dates import days_between, parse_timestamp
from marketloom.functions.geo import great_circle_km
from marketloom.functions.numeric import ratio, rounded_percent, rounded_ratio
from marketloom.functions.text import WHITE_SPACE, snake_case, strip
from marketloom.schemas import TIMESTAMP
from tests.support import create_df, collect_rows


def evaluate(spark, *columns):
    return collect_rows(spark.range(1).select(*columns))[0]


def test_rounded_ratio_rounds_exact_ties_half_up_or_half_even(spark):
    assert evaluate(
        spark,
        rounded_ratio(lit(201), lit(200)),
        rounded_ratio(lit(-201), lit(200)),
        rounded_ratio(lit(201), lit(200), half_even=True),
        rounded_ratio(lit(203), lit(200), half_even=True),
    ) == tuple(map(Decimal, ["1.01", "-1.01", "1.00", "1.02"]))


def test_rounded_percent_avoids_double_rounding(spark):
    percent = rounded_percent(lit(123_450_000_000 - 1), lit(10**12))
    assert evaluate(spark, percent) == (Decimal("12.34"),)


def test_division_by_zero_returns_null(spark):
    one, zero = lit(1), lit(0)
    assert evaluate(spark, ratio(one, zero), rounded_ratio(one, zero)) == (None, None)


def test_cap_preserves_null_and_recode_maps_it_to_default(spark):
    df = create_df(spark, [(1,), (50,), (None,)], {"v": "int"})
    result = df.select(
        cap("v", 10), recode("v", {1: "one"}), recode("v", {1: "one"}, "other")
    )
    assert collect_rows(result) == [
        (1, "one", "one"),
        (10, None, "other"),
        (None, None, "other"),
    ]


@pytest.mark.parametrize(
    "header, name",
    [
        ("Purchase Amount (USD)", "purchase_amount_usd"),
        ("orderID", "orderid"),
        ("__preço  médio__", "pre_o_m_dio"),
        ("a_ b", "a__b"),
    ],
)
def test_snake_case(header, name):
    assert snake_case(header) == name


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    separators = set("\x1c\x1d\x1e\x1f")
    whitespace = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(WHITE_SPACE) == whitespace - separators
    padded = lit(f"{WHITE_SPACE}a \xa0b{WHITE_SPACE}")
    assert evaluate(spark, strip(padded), strip(lit(WHITE_SPACE))) == ("a \xa0b", "")


def test_parse_timestamp_accepts_only_valid_timestamps(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    }
    invalid = [
        "2023-02-29",
        "2024-01-01 25:00:00",
        "2024-13-01",
        "0000-01-01",
        "2024",
        "now",
        "",
    ]
    parsed = evaluate(
        spark, *(parse_timestamp(lit(text)) for text in [*valid, *invalid])
    )
    assert list(parsed) == [*valid.values(), *[None] * len(invalid)]


def test_days_between_ignores_dst_transitions(spark):
    rows = [(datetime(2023, 3, 12, 2, 30), datetime(2023, 3, 13, 2, 30))]
    df = create_df(spark, rows, {"a": TIMESTAMP, "b": TIMESTAMP})
    assert collect_rows(df.select(days_between("a", "b"))) == [(1.0,)]


def test_great_circle_distances(spark):
    def distance_km(*coordinates):
        return great_circle_km(*(lit(value).cast("double") for value in coordinates))

    distances = evaluate(
        spark,
        distance_km(9, 9, 9, 9),
        distance_km(10, 0, -10, 180),
        distance_km(None, 0, 0, 0),
    )
    assert distances == (0, pytest.approx(20015.087, abs=0.01), None)
