"""Read and write standard CSV: a header row, double quotes, and quotes escaped by doubling."""

import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count_if,
    from_csv,
    inline,
    lit,
    struct,
    when,
)

from marketloom.functions.columns import alias_columns
from marketloom.functions.dates import TIME_SUFFIXES, parse_timestamp
from marketloom.functions.text import normalize_null_strings
from marketloom.operators.cleaning import normalize_names
from marketloom.operators.frames import literal_rows, union_all
from marketloom.schemas import (
    MARKETPLACE_TABLES,
    RAW_TABLES,
    TIMESTAMP,
    require_columns,
)
from marketloom.sources import files
from marketloom.sources.csv_splitting import DIALECT, Dialect, read_records
from marketloom.sources.scratch import materialize, materialize_and_observe
from marketloom.threads import map_concurrently

logger = logging.getLogger(__name__)

# Tables whose undeclared columns are parsed as timestamps based on their name suffix.
TABLES_WITH_TIMES = ("market_orders", "order_reviews")

# Part files with more distinct headers than this are assumed to have no header row.
MAX_LAYOUTS = 100

# Lines sampled with the header, so that early multiline records are detected without a full scan.
LEADING_LINES = 1000


class ParsedRecords(NamedTuple):
    """Typed rows, and the records rejected for not matching the schema."""

    accepted: DataFrame
    rejected: DataFrame


class _Layout(NamedTuple):
    """Records that share a header, and whether all of them are valid against it."""

    header: str
    width: int
    records: DataFrame
    all_fit: bool


def write_csv(df: DataFrame, path: str, **options: str) -> None:
    """Write CSV part files to a new directory, preserving whitespace and microsecond precision."""
    lossless_options = {
        "header": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    df.write.options(**{**DIALECT, **lossless_options, **options}).csv(path)


def cast_field(text: Column, dtype: str) -> Column:
    """Cast a CSV field to ``dtype``, returning null if it cannot be parsed."""
    return parse_timestamp(text) if dtype == TIMESTAMP else text.try_cast(dtype)


class CsvFolder:
    """A landing directory of raw tables, each a file or part file directory named ``<table>.csv``.

    ``file_names`` overrides the file name per table, for exports with different naming. Each part
    file is parsed using its own header. Records with too many fields or an unclosed quote are
    rejected with a warning; missing trailing fields become null.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_names: Mapping[str, str] | None = None,
    ):
        if not files.exists(spark, folder):
            raise FileNotFoundError(f"no folder at {folder}")
        table_files = {table: f"{table}.csv" for table in RAW_TABLES} | dict(
            file_names or {}
        )
        self.spark = spark
        self._paths = {
            table: files.join(folder, name) for table, name in table_files.items()
        }

    def arrived(self) -> list[str]:
        """List the marketplace tables whose files exist, skipping missing ones with a warning."""
        missing = [
            t
            for t in MARKETPLACE_TABLES
            if not files.exists(self.spark, self._paths[t])
        ]
        for table in missing:
            logger.warning("skipping %s: no file at %s", table, self._paths[table])
        return [table for table in MARKETPLACE_TABLES if table not in missing]

    def read_marketplace(self) -> dict[str, DataFrame]:
        """Read the marketplace tables listed by :meth:`arrived` with their declared types."""
        tables = self.arrived()
        return dict(zip(tables, map_concurrently(self.spark, self.read, tables)))

    def read(self, table: str) -> DataFrame:
        """Return the accepted rows from :meth:`parse`."""
        return self.parse(table).accepted

    def parse(self, table: str) -> ParsedRecords:
        """Parse a table into its declared types, matching columns to the header by name.

        Headers are first normalized to snake case, and undeclared columns pass through. Strings are
        preserved, so zip prefixes keep their leading zeros. The source files must remain available
        while the result is in use; call :meth:`stage` for a materialized copy.
        """
        path = self._existing_path(table)
        schema = RAW_TABLES[table]
        dialect = Dialect({"header": "true"})

        def resolve_dtype(column: str) -> str:
            is_timestamp = table in TABLES_WITH_TIMES and column.endswith(TIME_SUFFIXES)
            return schema.get(column, TIMESTAMP if is_timestamp else "string")

        def parse_rows(records: DataFrame, columns: Sequence[str]) -> DataFrame:
            raw_df = normalize_names(
                _parse_fields(records, ["string"] * len(columns), dialect).toDF(
                    *columns
                )
            )
            require_columns(raw_df, schema)
            return raw_df.select(
                *(
                    cast_field(normalize_null_strings(c), resolve_dtype(c)).alias(c)
                    for c in raw_df.columns
                )
            )

        return self._parse(path, dialect, parse_rows)

    def stage(self, table: str) -> DataFrame:
        """Materialize :meth:`read` to scratch Parquet so that repeated scans avoid reparsing."""
        return materialize(self.read(table))

    def read_inferred(self, table: str, **options: str) -> DataFrame:
        """Read a table with its original headers and inferred schema, using Spark CSV ``options``.

        Line splitting only supports UTF-8, so any other ``encoding`` falls back to Spark's
        multiline reader, which reads each file in a single task.
        """
        path = self._existing_path(table)
        dialect = Dialect({"header": "true", "inferSchema": "true", **options})
        if dialect.options["encoding"].upper() not in ("UTF-8", "UTF8", "US-ASCII"):
            return self.spark.read.options(**dialect.options).csv(path, multiLine=True)

        def parse_rows(records: DataFrame, columns: Sequence[str]) -> DataFrame:
            dtypes = _infer_types(records, len(columns), dialect)
            return _parse_fields(records, dtypes, dialect).toDF(*columns)

        return self._parse(path, dialect, parse_rows).accepted

    def _parse(
        self,
        path: str,
        dialect: Dialect,
        parse_rows: Callable[[DataFrame, Sequence[str]], DataFrame],
    ) -> ParsedRecords:
        layouts = _detect_simple_layout(self.spark, path, dialect) or _detect_layouts(
            self.spark, path, dialect
        )
        text = col("csv_text")
        accepted_dfs, rejected_dfs = [], []
        for header, n_columns, records, all_valid in layouts:
            is_valid = lit(True)
            if not all_valid:
                is_valid = (
                    dialect.n_fields(text) <= n_columns
                ) & ~dialect.is_left_open(text)
            accepted_dfs.append(
                parse_rows(
                    records.filter(is_valid), self._names(header, n_columns, dialect)
                )
            )
            rejected_dfs.append(records.filter(~is_valid).select("file", text))

        rejected_df, rejected_count = materialize_and_observe(
            union_all(rejected_dfs), F.count("*")
        )
        if rejected_count:
            logger.warning(
                "%s: %d records do not fit their header and are set aside",
                path,
                rejected_count,
            )
        return ParsedRecords(union_all(accepted_dfs), rejected_df)

    def _names(self, header: str, n_columns: int, dialect: Dialect) -> list[str]:
        columns = [None] * n_columns
        if dialect.is_on("header"):
            header_df = literal_rows(self.spark, [(header,)], {"csv_text": "string"})
            columns = _parse_fields(header_df, ["string"] * n_columns, dialect).first()
        columns = [name or f"_c{index}" for index, name in enumerate(columns)]
        if duplicates := [
            name for name, count in Counter(columns).items() if count > 1
        ]:
            raise ValueError(f"the header has {duplicates} more than once")
        return columns

    def _existing_path(self, table: str) -> str:
        if table not in self._paths:
            raise KeyError(
                f"no raw table is called {table!r}; choose from {sorted(self._paths)}"
            )
        if not files.exists(self.spark, self._paths[table]):
            raise FileNotFoundError(f"no file at {self._paths[table]}")
        return self._paths[table]


def _detect_simple_layout(
    spark: SparkSession, path: str, dialect: Dialect
) -> list[_Layout]:
    """Return a single layout if the files can be parsed without staging, otherwise an empty list.

    This fast path requires that no record spans multiple lines and that every file has the same
    header on its first line and nowhere else. Both conditions are checked in one full scan.
    """
    lines = read_records(spark, path, dialect, by_line=True)
    text = col("csv_text")
    line_stats_df = lines.select(
        text, dialect.n_fields(text), dialect.is_left_open(text)
    )
    sample_rows = line_stats_df.take(LEADING_LINES)
    if not sample_rows or any(
        has_unclosed_quote for *_, has_unclosed_quote in sample_rows
    ):
        return []

    header, n_columns, _ = sample_rows[0]
    is_header = text == header
    first_line = F.min(when(col("split") == 0, col("line")))
    header_line = F.min(when(is_header, col("line")))
    has_valid_header = (count_if(is_header) == 1) & header_line.eqNullSafe(first_line)
    is_simple, max_fields = (
        lines.groupBy("file")
        .agg(has_valid_header.alias("headed"), *_record_validation_aggs(dialect))
        .agg(bool_and(col("headed") & ~col("left_open")), F.max("widest"))
        .first()
    )
    data_df = lines.filter(~is_header) if dialect.is_on("header") else lines
    return (
        [_Layout(header, n_columns, data_df, max_fields <= n_columns)]
        if is_simple
        else []
    )


def _detect_layouts(spark: SparkSession, path: str, dialect: Dialect) -> list[_Layout]:
    """Return one layout per distinct header, using a scratch copy to locate headers by position."""
    records = read_records(spark, path, dialect)
    text = col("csv_text")
    first_record = F.min(struct("split", "line", "csv_text")).alias("first")
    file_stats_df = materialize(
        records.groupBy("file").agg(first_record, *_record_validation_aggs(dialect))
    )
    n_fields = dialect.n_fields(text)
    headers = (
        file_stats_df.groupBy("first.csv_text")
        .agg(
            *alias_columns(
                file=F.min("file"),
                widest=F.max("widest"),
                left_open=bool_or("left_open"),
            )
        )
        .orderBy("file")
        .select(text, n_fields, (col("widest") <= n_fields) & ~col("left_open"))
        .take(MAX_LAYOUTS + 1)
    )
    if not 0 < len(headers) <= MAX_LAYOUTS:
        raise ValueError(f"the files at {path} have no header in common")

    data_df = records.join(file_stats_df, "file")
    if dialect.is_on("header"):
        data_df = data_df.filter(col("line") != col("first.line"))
    return [
        _Layout(
            header,
            n_columns,
            data_df.filter(col("first.csv_text") == header),
            all_valid,
        )
        for header, n_columns, all_valid in headers
    ]


def _record_validation_aggs(dialect: Dialect) -> list[Column]:
    """Build aggregates for the maximum field count and whether any record has an unclosed quote."""
    text = col("csv_text")
    return alias_columns(
        widest=F.max(dialect.n_fields(text)),
        left_open=bool_or(dialect.is_left_open(text)),
    )


def _parse_fields(
    records: DataFrame, dtypes: Sequence[str], dialect: Dialect
) -> DataFrame:
    schema = ", ".join(f"_c{index} {dtype}" for index, dtype in enumerate(dtypes))
    # Use the inline generator so that each record is parsed once, regardless of downstream filters.
    return records.select(inline(array(from_csv("csv_text", schema, dialect.options))))


def _infer_types(records: DataFrame, n_columns: int, dialect: Dialect) -> list[str]:
    """Infer column types from all records using Spark's CSV reader."""
    spark = records.sparkSession
    # The reader takes the column count from the first record, so prepend a row of empty fields.
    placeholder = dialect.separator.join([dialect.options["quote"] * 2] * n_columns)
    placeholder_df = literal_rows(spark, [(placeholder,)], {"csv_text": "string"})
    text_df = placeholder_df.union(records.select("csv_text"))
    # Call the JVM Dataset[String] overload directly; PySpark would serialize rows through Python.
    dataset = getattr(text_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    reader = spark.read.options(**{**dialect.options, "header": "false"})._jreader
    return [field.dataType().sql() for field in reader.csv(dataset).schema().fields()]
