"""Helpers for reading file streams and upserting them into stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, spark_partition_id

from marketloom.schemas import RAW_TABLES, to_ddl
from marketloom.session import set_defaults
from marketloom.sources import files
from marketloom.sources.merged import MergedTable
from marketloom.sources.scratch import scratch_scope

# Limits micro-batch size so that a backlog is split across batches.
BYTES_PER_BATCH = 4 * 1024**3

# Late rows are never dropped, so state never expires and must be stored off-heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

NUM_SALT_BUCKETS = 128


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new Parquet files from ``<data_dir>/<table>.parquet``."""
    if not files.exists(spark, data_dir):
        raise FileNotFoundError(f"no folder at {data_dir}")
    # Spark streams a literal path only if it is a directory. A glob can also match a single file.
    pattern = files.join(data_dir, f"{{{table}.parquet}}")
    reader = spark.readStream.schema(to_ddl(RAW_TABLES[table]))
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream on ``keys`` across all batches, keeping the first row per key.

    A streaming ``dropDuplicates`` sends all of a key's rows to one task. To limit skew, a salted
    pass first reduces each key to at most :data:`NUM_SALT_BUCKETS` rows.
    """
    salted_df = stream.withColumn(
        "_salt", pmod(spark_partition_id(), lit(NUM_SALT_BUCKETS))
    )
    return (
        salted_df.dropDuplicates([*keys, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(keys))
    )


def upsert_stream(
    table: MergedTable,
    stream: DataFrame,
    transform_batch: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, _: batch_df,
    every: str | None = None,
) -> MergedTable:
    """Upsert ``transform_batch(batch_df, batch_id)`` into ``table`` for each batch of changed rows.

    Returns once all available files are processed; the next call resumes from the checkpoint. If
    ``every`` is a trigger interval, such as '1 minute', it keeps polling for new files instead.
    The checkpoint is stored next to the table so that both are retained or deleted together. State
    is kept in RocksDB unless the session configures another state store provider.
    """

    @scratch_scope()
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(transform_batch(batch_df, batch_id))

    set_defaults(stream.sparkSession, STATE_STORE_CONFIG)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .option("checkpointLocation", table.store.path(f"{table.name}_progress"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table
