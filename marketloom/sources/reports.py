"""Summary reports for table reads and writes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit
from pyspark.sql.types import NumericType

from marketloom.functions.columns import as_column
from marketloom.operators.cleaning import normalize_names
from marketloom.operators.frames import aggregate_rows, literal_rows
from marketloom.sources.sink import WriteModeError
from marketloom.sources.store import TableStore

_LOAD_REPORT = {
    "position": "int",
    "table_name": "string",
    "rows_written": "bigint",
    "rows_stored": "bigint",
}
_WRITE_REPORT = {
    "step": "int",
    "write_mode": "string",
    "outcome": "string",
    "rows_written": "bigint",
    "rows_after": "bigint",
}


def header_report(df: DataFrame) -> DataFrame:
    """Report each column's raw header, normalized name, kind and non-null count."""
    normalized_df = normalize_names(df)
    return aggregate_rows(
        normalized_df,
        [
            {
                "position": lit(position),
                "raw_name": lit(header),
                "column_name": lit(field.name),
                "kind": lit(
                    "number" if isinstance(field.dataType, NumericType) else "text"
                ),
                "non_null": count(as_column(field.name)),
            }
            for position, (header, field) in enumerate(
                zip(df.columns, normalized_df.schema), 1
            )
        ],
    )


def load_and_report(
    store: TableStore, tables: Mapping[str, DataFrame], mode: str = "replace"
) -> DataFrame:
    """Write all tables and report row counts. Failed tables are skipped, with -1 rows written."""
    rows_written = store.write_all(tables, mode, keep_going=True)
    report_rows = [
        (position, name, rows_written[name], _count_stored_rows(store, name, df))
        for position, (name, df) in enumerate(tables.items(), 1)
    ]
    return literal_rows(store.spark, report_rows, _LOAD_REPORT)


def write_and_report(
    store: TableStore, name: str, writes: Sequence[tuple[str, DataFrame]]
) -> DataFrame:
    """Apply ``(mode, df)`` writes to one table in order and report the outcome of each."""
    report_rows = []
    for step, (mode, df) in enumerate(writes, 1):
        try:
            outcome, rows_written = "written", store.write(name, df, mode)
        except FileExistsError:
            outcome, rows_written = "exists", 0
        except WriteModeError:
            outcome, rows_written = "invalid", 0
        report_rows.append(
            (step, mode, outcome, rows_written, _count_stored_rows(store, name, df))
        )
    return literal_rows(store.spark, report_rows, _WRITE_REPORT)


def _count_stored_rows(store: TableStore, name: str, reference_df: DataFrame) -> int:
    return (
        store.read(name, dict(reference_df.dtypes)).count() if store.exists(name) else 0
    )
