"""Helpers for building and combining small DataFrames without joins."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct

from marketloom.functions.columns import alias_columns
from marketloom.schemas import Schema, to_ddl


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def combine_scalars(*scalar_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    union_df = union_all(scalar_dfs)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def with_scalars(df: DataFrame, scalars_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row of ``df`` using a scalar subquery."""
    subquery = scalars_df.select(struct(*scalars_df.columns)).scalar()
    return (
        df.withColumn("_figures", subquery).select("*", "_figures.*").drop("_figures")
    )


def aggregate_rows(df: DataFrame, rows: Sequence[Mapping[str, Column]]) -> DataFrame:
    """Aggregate ``df`` in one pass into several rows, each given as ``{column: aggregate}``.

    All rows are returned even if ``df`` is empty.
    """
    structs = array(*(struct(*alias_columns(**row)) for row in rows))
    return df.agg(structs.alias("rows")).select(inline("rows"))


def pad_missing_groups(df: DataFrame, column: str, labels: Iterable[str]) -> DataFrame:
    """Append a null-filled row per label so every label appears when grouping by ``column``."""
    padding_df = literal_rows(
        df.sparkSession, [(label,) for label in labels], {column: "string"}
    )
    return union_all([df, padding_df])


def literal_rows(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, needs no Python worker."""
    structs = array(*(struct(*(lit(value) for value in row)) for row in rows))
    typed_structs = structs.cast(f"array<struct<{to_ddl(schema)}>>")
    return spark.range(1 if rows else 0, numPartitions=1).select(inline(typed_structs))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
