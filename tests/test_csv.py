"""Test CSV parsing against Python's csv module. All records here are synthetic."""

import csv
import io
import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from marketloom.functions.text import NULL_STRINGS
from marketloom.plans.ingest import ingest_drop
from marketloom.schemas import CSV_RECORDS, MARKETPLACE_TABLES, TIMESTAMP
from marketloom.sources import queries
from marketloom.sources.csv_files import CsvFolder, write_csv
from marketloom.sources.csv_records import RECORD_SCHEMAS, ingest_records
from marketloom.sources.csv_splitting import Dialect, read_records
from marketloom.sources.raw import RawTables
from marketloom.sources.reports import header_report
from tests.support import (
    assert_same_rows,
    data_folder,
    create_df,
    collect_rows,
    count_input_rows,
)

SELLERS_HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"


def parse_field(text, dtype):
    if text is None or text in NULL_STRINGS:
        return None
    convert = {"string": str, "int": int, TIMESTAMP: datetime.fromisoformat}[dtype]
    try:
        return convert(text.strip())
    except ValueError:
        return None


def reference_parse(records, source):
    """Parse a source's records with the csv module; return accepted rows and rejected IDs."""
    dtypes = list(RECORD_SCHEMAS[source].values())
    accepted, rejected_ids = [], []
    for record_id, source_name, text in records:
        fields = next(csv.reader(io.StringIO(text, newline="")), [])
        if source_name == source and len(fields) > len(dtypes):
            rejected_ids.append(record_id)
        elif source_name == source:
            accepted.append(
                (record_id, *map(parse_field, fields + [None] * len(dtypes), dtypes))
            )
    return accepted, rejected_ids


@pytest.mark.parametrize(
    "source, query",
    [
        ("orders", queries.ingest_orders_csv),
        ("order_reviews", queries.ingest_reviews_csv),
    ],
)
def test_sample_records_match_reference_parser(spark, source, query):
    folder = data_folder("sf0.1")
    records = zip(*pq.read_table(f"{folder}/csv_records.parquet").to_pydict().values())
    assert_same_rows(
        collect_rows(query(spark, folder)), reference_parse(records, source)[0]
    )


def test_fuzzed_records_match_reference_parser(spark, store):
    rng = random.Random(11)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r\n",
        " ",
        "\xa0",
        "#",
        "'",
        "a",
        "📦",
        "NA",
        "4",
        "4.5",
    ]
    edge_case_fields = [
        "",
        "null",
        " NA ",
        "2024-01-31",
        "2024-02-31 10:00:00",
        '",' * 30_000,
    ]

    def generate_record():
        fields = [
            rng.choice(
                [
                    rng.choice(edge_case_fields),
                    "".join(rng.choices(tokens, k=rng.randrange(5))),
                ]
            )
            for _ in range(rng.randrange(1, 8))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    records = [(n, "order_reviews", generate_record()) for n in range(400)] + [
        (-1, "orders", "other")
    ]
    accepted, rejected_ids = reference_parse(records, "order_reviews")
    accepted_df = ingest_records(
        create_df(spark, records, CSV_RECORDS), "order_reviews", store
    )
    assert_same_rows(collect_rows(accepted_df), accepted)
    rejected_df = store.read("order_reviews_rejected").select(*CSV_RECORDS)
    assert_same_rows(collect_rows(rejected_df), [records[n] for n in rejected_ids])


def test_csv_round_trip_preserves_data_except_null_strings(spark, messy, tmp_path):
    tables = RawTables.from_parquet(spark, messy).marketplace()
    for name, df in tables.items():
        write_csv(df, f"{tmp_path}/{name}.csv")
    loaded = CsvFolder(spark, tmp_path).read_marketplace()
    for name, df in tables.items():
        assert loaded[name].dtypes == df.dtypes
        expected = [
            [None if str(v) in NULL_STRINGS else v for v in row]
            for row in collect_rows(df)
        ]
        assert_same_rows(collect_rows(loaded[name]), expected)


def test_columns_are_matched_by_name_and_extra_columns_pass_through(
    spark, tmp_path, caplog
):
    (tmp_path / "export_7.csv").write_text(
        "Review Score,order_id,review_comment_message,review_creation_date,"
        "review_answer_timestamp,seen_date,channel\r\n"
        '5,007,"two\nlines",2024-01-02,,2024-01-03,01\r\n',
        newline="",
    )
    tables = CsvFolder(
        spark, tmp_path, {"order_reviews": "export_7.csv"}
    ).read_marketplace()
    assert list(tables) == ["order_reviews"]
    assert collect_rows(tables["order_reviews"]) == [
        (5, "007", "two\nlines", datetime(2024, 1, 2), None, datetime(2024, 1, 3), "01")
    ]
    assert caplog.text.count("skipping") == len(MARKETPLACE_TABLES) - 1


def session_with_split_size(spark, split_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session


@pytest.mark.parametrize("city", ['"a ""b"", c"', '"a\nb"'])
def test_large_file_is_read_in_multiple_splits(spark, tmp_path, city):
    (tmp_path / "sellers.csv").write_text(SELLERS_HEADER + f"s,01037,{city},AA\n" * 500)
    session = session_with_split_size(spark, 2000)
    records = read_records(session, f"{tmp_path}/sellers.csv", Dialect())
    assert records.select("split").distinct().count() > 3
    sellers = CsvFolder(session, tmp_path).read("sellers")
    assert collect_rows(sellers.groupBy("seller_zip_code_prefix").count()) == [
        ("01037", 500)
    ]


@pytest.mark.parametrize("split_bytes", [700, 1 << 27])
def test_parsing_is_independent_of_split_boundaries(spark, tmp_path, split_bytes):
    rng = random.Random(5)
    tokens = ['"', ",", "\n", "\r\n", "\n\n", " ", "a", "é", "\\"]
    buffer = io.StringIO(newline="")
    buffer.write(SELLERS_HEADER.replace("\n", "\r\n"))
    for n in range(250):
        fields = [
            f"s{n}",
            *("".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3)),
        ]
        fields[2] += "line\n" * 400 * (n == 100)
        buffer.write(",".join('"' + field.replace('"', '""') + '"' for field in fields))
        buffer.write(
            rng.choice(["\n", "\r\n", "\n\r\n", '\ndisk,3.5" wide,c,d\r\n', "\n   \n"])
        )
    buffer.write(SELLERS_HEADER)
    (tmp_path / "sellers.csv").write_bytes(buffer.getvalue().encode("utf-8-sig"))

    _, *records = filter(None, csv.reader(io.StringIO(buffer.getvalue(), newline="")))
    expected = [
        [field or None for field in (record + [""] * 3)[:4]] for record in records
    ]
    sellers = CsvFolder(session_with_split_size(spark, split_bytes), tmp_path).read(
        "sellers"
    )
    assert_same_rows(collect_rows(sellers), expected)


def test_custom_quote_and_escape_apply_to_multiline_fields(spark, tmp_path):
    (tmp_path / "shoppers.csv").write_text(
        "id;note\n1;'it\\'s\nfine; \\'so\\''\n2;\"\n"
    )
    df = CsvFolder(spark, tmp_path).read_inferred(
        "shoppers", sep=";", quote="'", escape="\\"
    )
    assert sorted(collect_rows(df)) == [(1, "it's\nfine; 'so'"), (2, '"')]


def test_each_part_file_uses_its_own_header(spark, tmp_path):
    parts_dir = tmp_path / "sellers.csv"
    parts_dir.mkdir()
    (parts_dir / "1.csv").write_text(SELLERS_HEADER + "s1,01,city,AA\n")
    (parts_dir / "2.csv").write_text(
        ",".join(SELLERS_HEADER.strip().split(",")[::-1]) + "\nBB,x,02,s2"
    )
    sellers = CsvFolder(spark, tmp_path).read("sellers")
    assert sorted(collect_rows(sellers)) == [
        ("s1", "01", "city", "AA"),
        ("s2", "02", "x", "BB"),
    ]


def test_malformed_records_are_quarantined(spark, tmp_path, caplog):
    malformed = ["s2,02,a,b,AA", 's3,03,"never closed']
    (tmp_path / "sellers.csv").write_text(
        SELLERS_HEADER + "\n".join(["s1,01", *malformed])
    )
    summary = ingest_drop(CsvFolder(spark, tmp_path), f"{tmp_path}/raw")
    assert collect_rows(summary) == [("sellers", 1, 4, 2)]
    rejected_df = spark.read.parquet(f"{tmp_path}/raw/sellers_rejected")
    assert sorted(row.csv_text for row in rejected_df.collect()) == malformed
    assert "2 records do not fit" in caplog.text


def test_well_formed_files_are_scanned_twice_and_not_copied(spark, tmp_path):
    n_rows = 20_000
    parts_dir = tmp_path / "sellers.csv"
    parts_dir.mkdir()
    for part in range(2):
        records = "".join(f's{n},01037,"a, b",AA\n' for n in range(part, n_rows, 2))
        (parts_dir / f"{part}.csv").write_text(SELLERS_HEADER + records)
    session = session_with_split_size(spark, 100_000)
    actual = []
    csv_folder = CsvFolder(session, tmp_path)
    rows_read = count_input_rows(
        session, lambda: actual.extend(collect_rows(csv_folder.read("sellers")))
    )
    assert sorted(actual) == sorted(
        (f"s{n}", "01037", "a, b", "AA") for n in range(n_rows)
    )
    assert rows_read < 2.1 * n_rows
    assert all(
        path.endswith(".csv") for path in csv_folder.read("sellers").inputFiles()
    )


EDGE_CASE_PART_FILES = {
    "empty": ("", [], []),
    "only a header": (SELLERS_HEADER, [], []),
    "nulls": (SELLERS_HEADER + ",,,\n\nNA\n", [(None,) * 4] * 2, []),
    "header twice": (
        SELLERS_HEADER * 2,
        [tuple(SELLERS_HEADER.strip().split(","))],
        [],
    ),
    "too wide": (SELLERS_HEADER + "t,1,a,b,c\n", [], ["t,1,a,b,c"]),
    "line break": (SELLERS_HEADER + 't,1,"a\nb",c\n', [("t", "1", "a\nb", "c")], []),
    "late header": (
        "\n" * 25_000 + SELLERS_HEADER.upper() + "t,1,a,b",
        [("t", "1", "a", "b")],
        [],
    ),
}


@pytest.mark.parametrize(
    "text, accepted, rejected", EDGE_CASE_PART_FILES.values(), ids=EDGE_CASE_PART_FILES
)
def test_parses_edge_case_part_file_after_many_valid_records(
    spark, tmp_path, text, accepted, rejected
):
    parts_dir = tmp_path / "sellers.csv"
    parts_dir.mkdir()
    (parts_dir / "1.csv").write_text(SELLERS_HEADER + "s,01,city,AA\n" * 3000)
    (parts_dir / "2.csv").write_text(text)
    parsed = CsvFolder(session_with_split_size(spark, 20_000), tmp_path).parse(
        "sellers"
    )
    assert_same_rows(
        collect_rows(parsed.accepted), [("s", "01", "city", "AA")] * 3000 + accepted
    )
    assert [row.csv_text for row in parsed.rejected.collect()] == rejected


def test_blank_file_raises_missing_header_error(spark, tmp_path):
    (tmp_path / "sellers.csv").write_text("\n")
    with pytest.raises(ValueError, match="no header"):
        CsvFolder(spark, tmp_path).read("sellers")


def test_schema_inference_uses_reader_options(spark, tmp_path):
    (tmp_path / "shoppers.csv").write_text("Amount (USD)|No.|Unset\n1.5|a|\n|7|\n")
    df = CsvFolder(spark, tmp_path).read_inferred("shoppers", sep="|")
    assert collect_rows(header_report(df)) == [
        (1, "Amount (USD)", "amount_usd", "number", 1),
        (2, "No.", "no", "text", 2),
        (3, "Unset", "unset", "text", 0),
    ]


def test_missing_folder_file_table_or_column_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        CsvFolder(spark, tmp_path / "absent")
    with pytest.raises(FileNotFoundError):
        CsvFolder(spark, tmp_path).read_inferred("shoppers")
    with pytest.raises(KeyError, match="invoices"):
        CsvFolder(spark, tmp_path).read_inferred("invoices")
    (tmp_path / "sellers.csv").write_text("seller_id\ns\n")
    with pytest.raises(KeyError, match="seller_city"):
        CsvFolder(spark, tmp_path).read("sellers")
