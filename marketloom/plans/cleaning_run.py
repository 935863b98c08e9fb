"""Clean a batch of raw tables based on their actual schemas, and profile the results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from marketloom.operators.profiling import classify_columns, column_profile
from marketloom.schemas import MARKETPLACE_TABLES
from marketloom.sources.snapshots import save_cleaned
from marketloom.sources.store import TableStore
from marketloom.threads import map_concurrently


def clean_and_profile(
    raw_dir: str, store: TableStore, tables: Sequence[str] = tuple(MARKETPLACE_TABLES)
) -> DataFrame:
    """Overwrite each table's cleaned snapshot and profile every column of the stored data."""
    cleaned = map_concurrently(
        store.spark, lambda name: save_cleaned(raw_dir, name, store), tables
    )
    snapshots = dict(zip(tables, cleaned))
    join_keys = ["table_name", "column_name"]
    return (
        column_profile(snapshots)
        .join(broadcast(classify_columns(snapshots)), join_keys)
        .select(
            *join_keys, "kind", "non_null", "nulls", "n_unique", "earliest", "latest"
        )
    )
