"""Named Parquet tables under one root directory.

A table is replaced by writing to a staging directory and renaming it into place, so a failed write
leaves the existing data readable. The previous version is deleted if this store instance wrote it.
Versions from earlier runs are never deleted: they are archived in ``<root>/_replaced``.
"""

import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from marketloom.functions.columns import quoted
from marketloom.schemas import Schema, to_ddl
from marketloom.sources import files
from marketloom.sources.csv_files import write_csv
from marketloom.sources.scratch import parquet_codec, create_scratch_folder
from marketloom.sources.sink import Sink, to_spark_save_mode

logger = logging.getLogger(__name__)

STAGING_FOLDER = "_drafts"
REPLACED_FOLDER = "_replaced"

# Each store instance creates a marker file with this prefix in every directory it writes to.
_WRITER_MARKER_PREFIX = "_written_by_"


class TableStore(Sink):
    """Stores tables at ``<root>/<name>``. The root defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            files.absolute_path(spark, root) if root else create_scratch_folder(spark)
        )
        self._signature = f"{_WRITER_MARKER_PREFIX}{uuid.uuid4().hex}"
        self._created: set[str] = set()

    def path(self, name: str) -> str:
        """Return a table's path. Only simple identifiers are allowed, to prevent path traversal."""
        if not re.fullmatch(r"[A-Za-z]\w*", name, flags=re.ASCII):
            raise ValueError(f"{name!r} is not a table name")
        return files.join(self.root, name)

    def sql_name(self, name: str) -> str:
        """Return the SQL identifier for querying the table's files without a catalog entry."""
        return f"parquet.{quoted(self.path(name))}"

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""
        return files.exists(self.spark, self.path(name))

    def read(self, name: str, schema: Schema | None = None) -> DataFrame:
        """Read a stored table. Passing ``schema`` avoids a schema inference job."""
        if not self.exists(name):
            raise FileNotFoundError(f"no table {name!r} in {self.root}")
        reader = self.spark.read.schema(to_ddl(schema)) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def write(
        self,
        name: str,
        df: DataFrame,
        mode: str = "replace",
        partition_by: Sequence[str] = (),
        codec: str | None = None,
    ) -> int:
        """Write a table and return the number of rows written, counted in the same pass.

        Mode 'fail' raises ``FileExistsError`` if the table already exists.
        """
        to_spark_save_mode(mode)
        if mode == "fail" and self.exists(name):
            raise FileExistsError(f"table {name!r} already exists in {self.root}")
        if mode == "append" and self.exists(name):
            files.touch(self.spark, files.join(self.path(name), self._signature))
            row_count = append_parquet_files(df, self.path(name), partition_by, codec)
        else:
            with self.replacing(name) as staging_path:
                row_count = append_parquet_files(df, staging_path, partition_by, codec)
        logger.info("wrote %d rows to %s", row_count, self.path(name))
        return row_count

    def snapshot(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        self.write(name, df)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def export_csv(self, name: str, df: DataFrame) -> str:
        """Overwrite ``<root>/<name>.csv`` with CSV part files and return its path."""
        with self.replacing(name, ".csv") as staging_path:
            write_csv(df, staging_path)
        return f"{self.path(name)}.csv"

    @contextmanager
    def replacing(self, name: str, suffix: str = "") -> Iterator[str]:
        """Yield a staging path that is renamed to ``<root>/<name><suffix>`` on success."""
        spark = self.spark
        target_path = self.path(name) + suffix
        version = (
            f"{name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        )
        staging_path = files.join(self.root, STAGING_FOLDER, version)
        archive_path = files.join(self.root, REPLACED_FOLDER, version)
        try:
            yield staging_path
        except BaseException:
            files.remove(spark, staging_path)
            raise

        files.touch(spark, files.join(staging_path, self._signature))
        writer_markers = files.list_child_names(
            spark, target_path, _WRITER_MARKER_PREFIX
        )
        is_sole_writer = target_path in self._created and writer_markers == [
            self._signature
        ]
        if files.exists(spark, target_path):
            files.rename(spark, target_path, archive_path)
        files.rename(spark, staging_path, target_path)
        self._created.add(target_path)
        spark.catalog.refreshByPath(target_path)
        if is_sole_writer:
            files.remove(spark, archive_path)


def append_parquet_files(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), codec: str | None = None
) -> int:
    """Append ``df`` to ``path`` as Parquet and return the number of rows written."""
    if partition_by:
        # Rebalance to avoid small files while splitting large partitions across tasks.
        df = df.hint("rebalance", *partition_by)
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))
    writer = observed_df.write.mode("append").partitionBy(*partition_by)
    writer.parquet(path, compression=codec or parquet_codec(df.sparkSession))
    row_count = observation.get["rows"]
    if partition_by and not files.list_child_names(
        df.sparkSession, path, f"{partition_by[0]}="
    ):
        # An empty partitioned write creates no data files, so write one to preserve the schema.
        df.limit(0).write.mode("append").parquet(path)
    return row_count
