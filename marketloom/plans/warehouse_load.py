"""Full load of the star schema: validate the sources, write the tables, verify the result."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from marketloom.functions.columns import verdict
from marketloom.operators.frames import literal_rows, combine_scalars
from marketloom.operators.keys import IntegrityError, enforce_checks, failed_checks
from marketloom.schemas import STAR_TABLES
from marketloom.sources.raw import RawTables
from marketloom.sources.store import TableStore
from marketloom.warehouse.constraints import source_checks, star_key_checks
from marketloom.warehouse.star import FACT_TABLE, DerivedStar, StoredStar

logger = logging.getLogger(__name__)


def load_warehouse(raw: RawTables, store: TableStore) -> DataFrame:
    """Overwrite the six star schema tables and return ``table_name, expected, in_db, match``.

    Key violations raise ``IntegrityError`` before anything is overwritten; row count mismatches
    raise it after the write. Line items that reference an unknown customer, product or seller are
    loaded and logged. An interrupted load is safe to rerun.
    """
    enforce_checks(source_checks(raw))
    source = DerivedStar(raw)
    target = StoredStar(store)
    written_counts = {
        name: target.replace(name, source.table(name)) for name in STAR_TABLES
    }

    tables = {name: target.table(name) for name in STAR_TABLES} | {
        "lines": raw["order_items"]
    }
    count_dfs = (df.agg(count("*").alias(name)) for name, df in tables.items())
    actual_counts = combine_scalars(*count_dfs).first()
    if actual_counts[FACT_TABLE] != actual_counts["lines"] or any(
        actual_counts[name] != n for name, n in written_counts.items()
    ):
        raise IntegrityError(
            f"wrote {written_counts}, but counted {actual_counts.asDict()}"
        )

    for check, orphan_count in failed_checks(star_key_checks(target)).items():
        logger.warning("%s: %d lines point to an unknown id", check, orphan_count)

    return literal_rows(
        store.spark,
        [(name, n, actual_counts[name]) for name, n in written_counts.items()],
        {"table_name": "string", "expected": "bigint", "in_db": "bigint"},
    ).withColumn("match", verdict(col("expected") == col("in_db")))
