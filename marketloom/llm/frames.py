"""Shared DataFrame helpers: materialization, row numbering and skew-tolerant joins."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from functools import wraps
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    xxhash64,
)

from marketloom.functions.columns import ColumnOrName, as_column
from marketloom.operators.frames import unique_column_name
from marketloom.operators.presence import split_by_possible_match
from marketloom.sources.scratch import materialize, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# monotonically_increasing_id() stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33


def stored(df: DataFrame, **options: str) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory so that it survives executor loss.

    Spark has accurate size statistics for the resulting table, so it broadcasts it only if it is
    small. Otherwise it can split skewed join keys, which it cannot do next to an aggregation.
    """
    with _shuffle_file_cleanup(df.sparkSession):
        return materialize(df, **options)


def stores_only_its_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap ``step`` to materialize its result with :func:`stored` and delete its intermediates."""

    @wraps(step)
    def wrapper(*args, **options) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope():
            return outer_context.run(stored, step(*args, **options))

    return wrapper


def text_bytes(text: ColumnOrName = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(as_column(text).cast("string"), lit("")).cast("binary")


def document_key() -> dict[str, Column]:
    """Return key columns that identify a document even if ``doc_id`` is null or duplicated."""
    return {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}


def row_hash(df: DataFrame) -> Column:
    """Hash all columns. Maps and variants are cast to strings because Spark cannot hash them."""
    return xxhash64(
        *(
            (
                as_column(name).cast("string")
                if "map<" in dtype or "variant" in dtype
                else as_column(name)
            )
            for name, dtype in df.dtypes
        )
    )


def join_results(
    df: DataFrame,
    results: DataFrame,
    keys: Mapping[str, Column],
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Left-join the non-key columns of ``results``, which must have one row per key, onto ``df``.

    ``keys`` maps each join key in ``results`` to an expression over ``df``. The join is null-safe.
    Unmatched rows get ``defaults``, or null if no default is given.
    """
    defaults = defaults or {}
    left_names = {name: unique_column_name(df, f"key_{name}") for name in keys}
    right_names = {
        name: unique_column_name(df, f"result_{name}") for name in results.columns
    }
    joined = df.withColumns(
        {left_names[name]: value for name, value in keys.items()}
    ).join(
        results.toDF(*right_names.values()),
        [col(left_names[name]).eqNullSafe(col(right_names[name])) for name in keys],
        "left",
    )
    result_columns = {
        name: coalesce(temp_name, defaults.get(name, lit(None)))
        for name, temp_name in right_names.items()
        if name not in keys
    }
    return joined.withColumns(result_columns).drop(
        *left_names.values(), *right_names.values()
    )


def join_sparse_results(
    df: DataFrame,
    results: DataFrame,
    keys: Mapping[str, Column],
    defaults: Mapping[str, Column],
) -> DataFrame:
    """Join like :func:`join_results`, but avoid shuffling wide rows that have no match.

    This costs a second scan of ``df``. Candidate rows use a shuffle hash join with the narrow
    results as the build side, since a sort could spill the wide rows to disk again.
    """
    candidates, unmatched = split_by_possible_match(df, results, keys)
    joined = join_results(candidates, results.hint("shuffle_hash"), keys, defaults)
    return joined.union(join_results(unmatched, results.limit(0), keys, defaults))


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    The struct passes through a generator so that downstream filters cannot cause re-evaluation.
    """
    temp_name = unique_column_name(df, "record")
    exploded = df.withColumn(temp_name, explode(array(struct_column)))
    fields = exploded.schema[temp_name].dataType.names
    return exploded.withColumns({name: col(temp_name)[name] for name in fields}).drop(
        temp_name
    )


def filter_by_annotation(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Return the original rows of ``docs`` that satisfy ``condition`` after ``annotate`` runs."""
    wrapped = docs.select("doc_id", "text", struct("*").alias("whole_row"))
    return annotate(wrapped).filter(condition).select("whole_row.*")


def add_row_numbers(
    df: DataFrame, order: Sequence[ColumnOrName], name: str
) -> tuple[DataFrame, int]:
    """Add consecutive zero-based row numbers in ``order``; return the result and its row count.

    Rows are globally sorted and materialized; only per-partition counts are collected.
    Ties are broken by a hash of the whole row, so numbering is independent of partitioning.
    A unique row ID lets the sort spread any number of identical rows across partitions.
    """
    hash_column = unique_column_name(df, "digest")
    id_column = unique_column_name(df, "ticket")
    sorted_df = stored(
        df.withColumn(hash_column, row_hash(df))
        # Sort first so that a retried task assigns the same row IDs.
        .sortWithinPartitions(hash_column)
        .withColumn(id_column, monotonically_increasing_id())
        .orderBy(*map(as_column, order), hash_column, id_column)
        .withColumn(id_column, monotonically_increasing_id())
        .drop(hash_column)
    )
    partition_id = shiftright(id_column, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
    ]
    offset = expr(f"array({', '.join(f'{count}L' for count in offsets)})")[partition_id]
    row_number = offset + col(id_column) % (1 << _ROW_BITS)
    return sorted_df.withColumn(name, row_number).drop(id_column), offsets[-1]


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a job ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
