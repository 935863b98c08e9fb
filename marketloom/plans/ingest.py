"""Ingest a batch of CSV files into the raw Parquet tables that downstream jobs read."""

from pyspark.sql import DataFrame

from marketloom.operators.profiling import table_summary
from marketloom.sources.csv_files import CsvFolder
from marketloom.sources.raw import table_path
from marketloom.sources.scratch import scratch_scope
from marketloom.sources.store import TableStore
from marketloom.threads import map_concurrently


def ingest_drop(source: CsvFolder, raw_dir: str) -> DataFrame:
    """Overwrite each marketplace table found in ``source``; return its row, column and null counts.

    Malformed records that do not match the header are written to ``<table>_rejected``.
    """
    tables = source.arrived()
    store = TableStore(source.spark, raw_dir)
    if not tables:
        raise FileNotFoundError("the folder holds none of the marketplace's files")

    @scratch_scope()
    def ingest_table(name: str) -> DataFrame:
        accepted, rejected = source.parse(name)
        store.write(f"{name}_rejected", rejected)
        with store.replacing(name, ".parquet") as staging_path:
            accepted.write.parquet(staging_path)
        return source.spark.read.schema(accepted.schema).parquet(
            table_path(raw_dir, name)
        )

    return table_summary(
        dict(zip(tables, map_concurrently(source.spark, ingest_table, tables)))
    )
