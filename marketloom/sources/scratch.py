"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from marketloom.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a directory under the session's checkpoint directory, deleted on application exit."""
    path = files.join(_checkpoint_root(spark), f"marketloom-{uuid.uuid4().hex}")
    cleanup = files.make_temporary_folder(spark, path)
    if scope := _scope.get():
        scope.callback(cleanup)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created inside the block when it exits."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(
    df: DataFrame, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Compute ``df`` once and return it as a scan of a scratch Parquet table.

    Downstream reads benefit from column pruning, and Spark plans joins using the table's actual
    size instead of an estimate. The result is read with ``spark``, which defaults to the session
    of ``df``. ``options`` are passed to the Parquet writer.
    """
    spark = spark or df.sparkSession
    path = create_scratch_folder(spark)
    df.write.mode("append").options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_observe(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Return the result of :func:`materialize` and an aggregate observed during the write."""
    observation = Observation()
    observed_df = df.observe(observation, metric.alias("value"))
    materialized_df = materialize(
        observed_df, compression=parquet_codec(df.sparkSession)
    )
    return materialized_df, observation.get["value"]


def parquet_codec(spark: SparkSession) -> str:
    """Return the configured codec, or zstd if unset, since Snappy cannot compress random IDs."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
