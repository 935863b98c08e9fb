"""Ingestion and export jobs over a directory of raw Parquet tables.

Output is written under ``output_dir``, or to a scratch directory if none is given.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketloom.sources.csv_records import ingest_records
from marketloom.sources.raw import RawTables
from marketloom.sources.reports import write_and_report
from marketloom.sources.snapshots import save_cleaned
from marketloom.sources.store import TableStore


def ingest_orders_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw order records into a typed snapshot, quarantining malformed records."""
    records = RawTables.from_parquet(spark, data_dir)["csv_records"]
    return ingest_records(records, "orders", TableStore(spark, output_dir))


def ingest_reviews_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw review records into a typed snapshot, quarantining malformed records."""
    records = RawTables.from_parquet(spark, data_dir)["csv_records"]
    return ingest_records(records, "order_reviews", TableStore(spark, output_dir))


def clean_table_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "order_reviews",
) -> DataFrame:
    """Clean a raw table's column names and string values, then save and return the snapshot."""
    return save_cleaned(data_dir, table, TableStore(spark, output_dir))


def table_write_modes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "order_payments",
    modes: Sequence[str] = ("fail", "append", "fail", "replace", "merge"),
) -> DataFrame:
    """Write a raw table once per mode and report each write's outcome and row counts."""
    df = RawTables.from_parquet(spark, data_dir)[table]
    return write_and_report(
        TableStore(spark, output_dir), table, [(mode, df) for mode in modes]
    )
