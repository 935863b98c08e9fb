"""Access to the raw marketplace tables by name."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators.cleaning import normalize_names
from marketloom.schemas import MARKETPLACE_TABLES, RAW_TABLES, require_columns
from marketloom.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw Parquet table in ``data_dir``."""
    return files.join(data_dir, f"{name}.parquet")


class RawTables:
    """Lazily loaded raw tables, accessed by name, e.g. ``raw["order_items"]``."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open = cache(load_table)

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> "RawTables":
        """Wrap existing DataFrames from any source."""
        return cls(tables.__getitem__)

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, data_dir: str, *, verify: bool = False
    ) -> "RawTables":
        """Load tables from the files or directories at ``<data_dir>/<table>.parquet``.

        Each table uses its stored schema, with column names normalized to lower snake case, so a
        job fails if a column it uses is missing. With ``verify``, every declared column is
        required.
        """

        def load_table(name: str) -> DataFrame:
            expected_schema = RAW_TABLES[name]
            df = normalize_names(spark.read.parquet(table_path(data_dir, name)))
            require_columns(df, expected_schema if verify else ())
            return df

        return cls(load_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    def marketplace(self) -> dict[str, DataFrame]:
        """Return the nine marketplace tables, keyed by name."""
        return {name: self[name] for name in MARKETPLACE_TABLES}
