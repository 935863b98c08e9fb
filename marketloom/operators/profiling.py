"""Profile the shape, null counts and distinct counts of tables. NaN is treated as null."""

import itertools
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    octet_length,
    posexplode,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from marketloom.functions.columns import as_column, alias_columns
from marketloom.functions.numeric import null_to_zero, rounded_percent
from marketloom.operators.cleaning import FLOATING_TYPES, replace_nan_with_null
from marketloom.operators.frames import aggregate_rows, literal_rows, union_all
from marketloom.operators.presence import with_possible_duplicate_flag
from marketloom.schemas import TIMESTAMP

# 2 ** 15 buckets give a HyperLogLog sketch a standard error of about 0.6%.
HLL_LG_CONFIG_K = 15
# Shorter strings cost about as much to shuffle as their hashes.
LONG_TEXT_BYTES = 24

_COLUMN_METADATA_SCHEMA = {
    "number": "int",
    "table_name": "string",
    "column_name": "string",
    "dtype": "string",
}


def table_summary(
    tables: Mapping[str, DataFrame], profile: DataFrame | None = None
) -> DataFrame:
    """Return the row, column and null counts of each table.

    Pass a stored :func:`column_profile` result as ``profile`` to avoid rescanning the tables.
    """
    if profile is not None:
        return (
            profile.filter(col("table_name").isin(list(tables)))
            .groupBy("table_name")
            .agg(
                F.max(col("non_null") + col("nulls")).alias("n_rows"),
                count("*").cast("int").alias("n_columns"),
                F.sum("nulls").alias("total_nulls"),
            )
        )

    def summarize_table(name: str, table: DataFrame) -> DataFrame:
        total_nulls = sum(
            count_if(as_column(column).isNull()) for column in table.columns
        )
        return replace_nan_with_null(table).agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            lit(len(table.columns)).alias("n_columns"),
            total_nulls.alias("total_nulls"),
        )

    return union_all(summarize_table(name, table) for name, table in tables.items())


def column_profile(
    tables: Mapping[str, DataFrame], *, approximate: bool = False
) -> DataFrame:
    """Return the data type and the non-null, null and distinct counts of every column.

    Exact distinct counts shuffle every distinct value, except that only the hash is shuffled for
    long strings that occur once. ``approximate`` uses fixed-size HyperLogLog sketches instead,
    in a single scan.
    """
    return _join_column_metadata(
        tables, _estimated_counts(tables) if approximate else _exact_counts(tables)
    )


def classify_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Classify each column as 'time', 'number' or 'text', with the min and max of time columns."""

    def describe_column(table_name: str, field: StructField) -> dict[str, Column]:
        is_temporal = isinstance(
            field.dataType, (DateType, TimestampType, TimestampNTZType)
        )
        is_numeric = isinstance(field.dataType, NumericType)
        timestamp = (as_column(field.name) if is_temporal else lit(None)).cast(
            TIMESTAMP
        )
        return {
            "table_name": lit(table_name),
            "column_name": lit(field.name),
            "kind": lit("time" if is_temporal else "number" if is_numeric else "text"),
            "earliest": F.min(timestamp),
            "latest": F.max(timestamp),
        }

    return union_all(
        aggregate_rows(table, [describe_column(name, field) for field in table.schema])
        for name, table in tables.items()
    )


def rank_by_nulls(profile: DataFrame) -> DataFrame:
    """Add ``null_pct`` to a profile, and ``null_rank`` for columns that contain nulls."""
    null_pct = rounded_percent("nulls", col("non_null") + col("nulls"), half_even=True)
    has_nulls = col("nulls") > 0
    rank_window = Window.partitionBy(has_nulls).orderBy(
        desc("null_pct"), "table_name", "column_name"
    )
    insert_index = profile.columns.index("nulls") + 1
    return profile.select(
        *profile.columns[:insert_index],
        null_to_zero(null_pct).alias("null_pct"),
        *profile.columns[insert_index:],
    ).withColumn("null_rank", when(has_nulls, row_number().over(rank_window)))


def null_ranking(tables: Mapping[str, DataFrame], n: int = 20) -> DataFrame:
    """Return the ``n`` columns with the highest null percentage."""
    ranked_df = rank_by_nulls(_join_column_metadata(tables, _null_counts(tables)))
    return ranked_df.filter(col("null_rank") <= n).orderBy("null_rank")


def _join_column_metadata(
    tables: Mapping[str, DataFrame], counts_df: DataFrame
) -> DataFrame:
    """Join each column's table, name and type to its counts on ``number``; missing counts are 0."""
    columns = [
        (name, *column) for name, table in tables.items() for column in table.dtypes
    ]
    metadata_rows = [(index, *column) for index, column in enumerate(columns)]
    return (
        literal_rows(counts_df.sparkSession, metadata_rows, _COLUMN_METADATA_SCHEMA)
        .join(broadcast(counts_df), "number", "left")
        .drop("number")
        .fillna(0)
    )


def _null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    column_indices = itertools.count()

    def build_aggregates(name: str) -> dict[str, Column]:
        index = lit(next(column_indices))
        n_non_null = count(as_column(name))
        return {
            "number": index,
            "non_null": n_non_null,
            "nulls": count("*") - n_non_null,
        }

    return union_all(
        aggregate_rows(
            replace_nan_with_null(table),
            [build_aggregates(name) for name in table.columns],
        )
        for table in tables.values()
    )


def _exact_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    value = col("value")
    is_known_unique = col("is_single")
    is_long = value.isNotNull() & (octet_length(value) >= LONG_TEXT_BYTES)
    is_non_null = is_known_unique | value.isNotNull()
    cells_df = _unpivot_cells(tables, lambda cell: cell.cast("string"))
    return (
        with_possible_duplicate_flag(
            cells_df, cells_df.filter(is_long), xxhash64("number", value), "repeats"
        )
        .withColumn("is_single", is_long & ~col("repeats"))
        .groupBy("number", "is_single", when(~is_known_unique, value).alias("value"))
        .count()
        .groupBy("number")
        .agg(
            F.sum(when(is_non_null, col("count"))).alias("non_null"),
            F.sum(when(~is_non_null, col("count"))).alias("nulls"),
            F.sum(when(is_known_unique, col("count")).when(is_non_null, 1)).alias(
                "n_unique"
            ),
        )
    )


def _estimated_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    hashes_df = _unpivot_cells(
        tables, lambda value: when(value.isNotNull(), xxhash64(value))
    )
    n_non_null = count("value")
    estimate = hll_sketch_estimate(hll_sketch_agg("value", HLL_LG_CONFIG_K))
    return hashes_df.groupBy("number").agg(
        *alias_columns(
            non_null=n_non_null,
            nulls=count("*") - n_non_null,
            n_unique=least(estimate, n_non_null),
        )
    )


def _unpivot_cells(
    tables: Mapping[str, DataFrame], encode: Callable[[Column], Column]
) -> DataFrame:
    """Unpivot every cell into ``number`` (its column index across all tables) and ``value``.

    In this long format, one narrow aggregation can profile any number of columns.
    """
    unpivoted_dfs, offset = [], 0
    for table in tables.values():
        # Adding zero normalizes -0.0 to 0.0.
        values = (
            as_column(name) + 0 if dtype in FLOATING_TYPES else as_column(name)
            for name, dtype in table.dtypes
        )
        exploded = posexplode(array(*map(encode, values))).alias("number", "value")
        unpivoted_dfs.append(
            replace_nan_with_null(table)
            .select(exploded)
            .withColumn("number", col("number") + offset)
        )
        offset += len(table.columns)
    return union_all(unpivoted_dfs)
