"""Merge-on-read upserts on plain Parquet, using a base table and a small change log.

Upserts are append-only, so their cost scales with the size of the change rather than the table. If
an upsert is interrupted, each key resolves to either its old or new row, and a retry completes it.
The log is periodically compacted into one revision, and merged into the base once the cumulative
compaction cost reaches that of a base rewrite. DataFrame and SQL readers share both directories.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from marketloom.functions.columns import quoted
from marketloom.operators.frames import literal_rows
from marketloom.schemas import Schema, conform_to_schema
from marketloom.sources import files
from marketloom.sources.store import TableStore

# Compact the change log when it reaches this many revisions.
MAX_REVISIONS = 8

# Prefixes of the numbered marker files in the change log directory.
_REVISION_PREFIX = "_revision_"
_COMPACTION_PREFIX = "_folds_"

# Use anti joins instead of a window so that predicates on any column push down to both tables.
_UNCHANGED_ROWS_SQL = (
    "SELECT {columns} FROM {base} AS base LEFT ANTI JOIN {log} AS later USING ({key})"
)
_LATEST_CHANGES_SQL = """
SELECT {columns} FROM {log} AS change
LEFT ANTI JOIN {log} AS later ON {same_key} AND later.revision > change.revision
"""
_CURRENT_ROWS_SQL = f"{_UNCHANGED_ROWS_SQL} UNION ALL {_LATEST_CHANGES_SQL}"


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table with one row per non-null ``key``. Concurrent writes are unsupported.

    The base table is stored as ``<name>`` and the change log as ``<name>_changes``.
    """

    store: TableStore
    name: str
    schema: Schema
    key: Sequence[str]
    partition_by: Sequence[str] = ()

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the row count. A failure leaves it unchanged."""
        with self.store.replacing(self._log_name) as log_path:
            self._empty(self._log_schema).write.parquet(log_path)
            df = conform_to_schema(df, self.schema)
            return self.store.write(
                self.name, df, "replace", self.partition_by, self._codec
            )

    def upsert(self, df: DataFrame) -> None:
        """Upsert full rows, creating the table if needed. Keys in ``df`` must be unique."""
        if not self.exists():
            self.replace(df)
            return
        revision = self._last(_REVISION_PREFIX) + 1
        # Reserve the revision number first so that it is never reused after an interrupted write.
        self._mark(_REVISION_PREFIX, revision)
        changes_df = self._as_revision(df, revision)
        self.store.write(self._log_name, changes_df, "append", codec=self._codec)
        if revision >= MAX_REVISIONS:
            self._shorten_log()

    def exists(self) -> bool:
        """Check whether the base table exists."""
        return self.store.exists(self.name)

    def read(self) -> DataFrame:
        """Return the current rows, valid until the next write. Empty if the table does not exist."""
        if not self.exists():
            return self._empty(self.schema)
        if self._last(_REVISION_PREFIX) or self._last(_COMPACTION_PREFIX):
            return self._query(
                _CURRENT_ROWS_SQL, base=self.store.read(self.name, self.schema)
            )
        return self.store.read(self.name, self.schema)

    def compact(self) -> None:
        """Merge the change log into the base table so that the base holds all current rows."""
        if self._last(_REVISION_PREFIX) or self._last(_COMPACTION_PREFIX):
            self.replace(self.read())

    def as_sql(self) -> str:
        """Return a SQL query that selects the current rows at execution time, for use in a view."""
        return self._render(
            _CURRENT_ROWS_SQL, *map(self.store.sql_name, (self.name, self._log_name))
        )

    def _shorten_log(self) -> None:
        spark = self.store.spark
        compaction_count = self._last(_COMPACTION_PREFIX) + 1
        base_bytes, log_bytes = (
            files.total_bytes(spark, self.store.path(name))
            for name in (self.name, self._log_name)
        )
        if compaction_count * log_bytes >= base_bytes:
            self.compact()
            return
        with self.store.replacing(self._log_name) as log_path:
            self._as_revision(
                self._query(_LATEST_CHANGES_SQL).hint("rebalance"), 0
            ).write.parquet(log_path)
            files.touch(
                spark, files.join(log_path, f"{_COMPACTION_PREFIX}{compaction_count}")
            )

    def _as_revision(self, df: DataFrame, revision: int) -> DataFrame:
        changes_df = conform_to_schema(df, self.schema).withColumn(
            "revision", lit(revision)
        )
        # The log is unpartitioned, so sort it to enable data skipping via Parquet statistics.
        return (
            changes_df.sortWithinPartitions(*self.partition_by)
            if self.partition_by
            else changes_df
        )

    @property
    def _codec(self) -> str:
        # Compaction compares base and log sizes, so all files use the compacted log's codec.
        return self.store.spark.conf.get("spark.sql.parquet.compression.codec")

    @property
    def _log_name(self) -> str:
        return f"{self.name}_changes"

    @property
    def _log_schema(self) -> Schema:
        return {**self.schema, "revision": "int"}

    def _last(self, prefix: str) -> int:
        return files.max_numeric_suffix(
            self.store.spark, self.store.path(self._log_name), prefix
        )

    def _mark(self, prefix: str, number: int) -> None:
        log_path = self.store.path(self._log_name)
        files.touch(self.store.spark, files.join(log_path, f"{prefix}{number}"))

    def _empty(self, schema: Schema) -> DataFrame:
        return literal_rows(self.store.spark, [], schema)

    def _query(self, template: str, **tables: DataFrame) -> DataFrame:
        log_df = self.store.read(self._log_name, self._log_schema)
        return self.store.spark.sql(
            self._render(template, "{base}", "{log}"), log=log_df, **tables
        )

    def _render(self, template: str, base_table: str, log_table: str) -> str:
        key_cols = [quoted(name) for name in self.key]
        return template.format(
            base=base_table,
            log=log_table,
            columns=", ".join(map(quoted, self.schema)),
            key=", ".join(key_cols),
            same_key=" AND ".join(f"later.{name} = change.{name}" for name in key_cols),
        )
