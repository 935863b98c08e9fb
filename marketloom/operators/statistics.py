"""Descriptive statistics as DataFrames. Functions taking ``*tables`` process every input column."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from marketloom.functions.columns import as_column, recode
from marketloom.functions.numeric import null_to_zero
from marketloom.operators.cleaning import replace_nan_with_null
from marketloom.operators.frames import (
    aggregate_rows,
    union_all,
    pad_missing_groups,
    with_scalars,
)
from marketloom.operators.quantiles import (
    ColumnQuantiles,
    column_quantiles,
    unpivot_numeric_columns,
)

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}

# Relative tolerance for the rounding error accumulated over a few floating-point operations.
_FLOAT_TOLERANCE = 4e-15


def grand_total(value_col: str) -> Column:
    """Sum ``value_col`` over an unpartitioned window. Use only on small, aggregated results."""
    return F.sum(value_col).over(Window.partitionBy())


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null value with its count ``n`` and totals ``n_values`` and ``n_rows``."""
    counts = df.groupBy(column).agg(
        count("*").alias("n"), count(column).alias("_present")
    )
    # Derive the totals from the grouped counts so the table is scanned only once.
    totals = counts.agg(F.sum("_present").alias("n_values"), F.sum("n").alias("n_rows"))
    return with_scalars(counts.filter(col("_present") > 0).drop("_present"), totals)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate value counts to their non-null mode, choosing the smallest value on a tie."""
    candidate = struct((-col(count_col)).alias("rarity"), col(value_col).alias("value"))
    return F.min(when(col(value_col).isNotNull(), candidate))["value"]


def describe(
    *tables: DataFrame,
    quantiles: Mapping[str, float] = QUARTILES,
    found: ColumnQuantiles | None = None,
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quantiles per numeric column.

    Pass precomputed ``quantiles`` for every column as ``found`` to avoid recomputing them.
    """
    found = found or column_quantiles(tables, list(quantiles.values()))

    def build_aggregates(name: str) -> dict[str, Column]:
        value = as_column(name).cast("double")
        # Centre on a quantile (any will do) to avoid precision loss on large, nearly equal values.
        centred = value - float(found[name][0] or 0)
        return {
            "column_name": lit(name),
            "n": count(value),
            "nulls": count_if(value.isNull()),
            "mean": avg(value),
            "std": stddev_samp(centred),
            "min_value": F.min(value),
            **{
                label: lit(q).cast("double") for label, q in zip(quantiles, found[name])
            },
            "max_value": F.max(value),
        }

    return union_all(
        aggregate_rows(
            replace_nan_with_null(table),
            [build_aggregates(name) for name in table.columns],
        )
        for table in tables
    )


def describe_text(table: DataFrame) -> DataFrame:
    """Compute count, distinct count, mode and mode frequency for each column, cast to string."""
    text_df = table.select(*(as_column(name).cast("string") for name in table.columns))
    counts = (
        text_df.unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    is_not_null = col("value").isNotNull()
    return (
        pad_missing_groups(counts, "column_name", table.columns)
        .groupBy("column_name")
        .agg(
            null_to_zero(F.sum(when(is_not_null, col("count")))).alias("n"),
            null_to_zero(F.sum(when(~is_not_null, col("count")))).alias("nulls"),
            count("value").alias("n_unique"),
            most_frequent("value", "count").alias("top_value"),
            F.max(when(is_not_null, col("count"))).alias("top_freq"),
        )
    )


def describe_all(table: DataFrame) -> DataFrame:
    """Apply :func:`describe` to the numeric columns and :func:`describe_text` to the rest."""
    numeric_cols = [
        field.name for field in table.schema if isinstance(field.dataType, NumericType)
    ]
    text_df = table.drop(*numeric_cols)
    summaries = [describe_text(text_df)] if text_df.columns else []
    if numeric_cols:
        summaries.append(describe(table.drop(*text_df.columns)))
    return union_all(summaries)


def histograms(*tables: DataFrame, bins: int | Mapping[str, int]) -> DataFrame:
    """Compute an equal-width histogram over each column's range, including empty bins.

    ``bins`` is a single bin count or one per column. Bins are left-closed, and the last bin also
    includes the maximum. The range of a constant column is widened by 0.5 on each side.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    n_bins = col("bins")
    values = (
        unpivot_numeric_columns(*tables)
        .select("column_name", value.cast("double"))
        .dropna()
    )

    tolerance = greatest(F.abs(low), F.abs(high)) * _FLOAT_TOLERANCE
    margin = when(high - low <= tolerance, 0.5).otherwise(0.0)
    ranges = (
        values.groupBy("column_name")
        .agg(F.min(value).alias("low"), F.max(value).alias("high"))
        .withColumns({"low": low - margin, "high": high + margin})
        .withColumn(
            "bins", lit(bins) if isinstance(bins, int) else recode("column_name", bins)
        )
    )

    width = (high - low) / n_bins
    bin_number = least(floor((value - low + tolerance) / width) + 1, n_bins).cast("int")
    # One row per column, so the ranges are safe to broadcast.
    binned = values.join(broadcast(ranges), "column_name").select(
        *ranges.columns, bin_number.alias("bin"), lit(1).alias("n")
    )
    empty_bins = ranges.withColumns(
        {"bin": explode(sequence(lit(1), n_bins)), "n": lit(0)}
    )
    return (
        binned.unionByName(empty_bins)
        .groupBy(*ranges.columns, "bin")
        .agg(F.sum("n").alias("n"))
        .select(
            "column_name",
            "bin",
            (low + width * (col("bin") - 1)).alias("bin_low"),
            (low + width * col("bin")).alias("bin_high"),
            "n",
        )
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation matrix as ``col_a, col_b, corr`` on pairwise-complete rows.

    A coefficient is null if either column is constant on those rows.
    """
    pairs = array(
        *(
            struct(
                lit(a).alias("a"),
                lit(b).alias("b"),
                col(columns[a]).cast("double").alias("x"),
                col(columns[b]).cast("double").alias("y"),
            )
            for a, b in combinations_with_replacement(range(len(columns)), 2)
        )
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    coefficient = when(col("a") == col("b"), 1.0).otherwise(pearson)
    upper_triangle = (
        replace_nan_with_null(df.select(*columns))
        .select(inline(pairs))
        .dropna(subset=["x", "y"])
        .groupBy("a", "b")
        .agg(when(both_vary, coefficient).alias("corr"))
    )

    names, size = lit(list(columns)), len(columns)
    row_index = floor(col("id") / size).cast("int")
    col_index = (col("id") % size).cast("int")
    matrix = df.sparkSession.range(size * size, numPartitions=1).select(
        get(names, row_index).alias("col_a"),
        get(names, col_index).alias("col_b"),
        least(row_index, col_index).alias("a"),
        greatest(row_index, col_index).alias("b"),
    )
    return matrix.join(broadcast(upper_triangle), ["a", "b"], "left").drop("a", "b")
