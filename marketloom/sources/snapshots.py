"""Cleaned snapshots of raw tables, based on their stored schemas."""

from pyspark.sql import DataFrame

from marketloom.operators.cleaning import clean_table
from marketloom.sources.raw import table_path
from marketloom.sources.store import TableStore


def save_cleaned(raw_dir: str, table: str, store: TableStore) -> DataFrame:
    """Overwrite the snapshot ``table`` with the cleaned raw table and read it back.

    No columns are added or dropped. String timestamps are parsed only for ``market_orders``.
    """
    raw_df = store.spark.read.parquet(table_path(raw_dir, table))
    return store.snapshot(
        table, clean_table(raw_df, parse_times=table == "market_orders")
    )
