"""Exact, linearly interpolated quantiles that scale to any number of rows.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory. These functions
count each value, then look up only the two values around each quantile in the sorted counts.
Decimals and integers are interpolated as decimals, so comparing a value with its quantile is exact.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, floor, isnan, lit, when

from marketloom.functions.columns import as_column
from marketloom.operators.cleaning import replace_nan_with_null
from marketloom.operators.frames import union_all
from marketloom.operators.ordering import SortedRows
from marketloom.sources.scratch import materialize, scratch_scope

Quantile = Decimal | float | None
ColumnQuantiles = Mapping[str, Sequence[Quantile]]


def unpivot_numeric_columns(*tables: DataFrame) -> DataFrame:
    """Unpivot the tables' numeric columns into ``column_name, value``, replacing NaN with null."""
    return union_all(
        replace_nan_with_null(table).unpivot([], None, "column_name", "value")
        for table in tables
    )


def grouped_quantiles(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    fractions: Mapping[str, float],
    *,
    fixed_groups: bool = False,
    counted_in: str | None = None,
) -> DataFrame:
    """Compute quantiles per group, with one column for each named fraction between 0 and 1.

    Groups without values are omitted. If ``df`` is pre-aggregated to one row per group and value,
    ``counted_in`` names its row count column.
    """
    if not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError(f"fractions must lie between 0 and 1: {dict(fractions)}")
    # Integer ratios avoid floating-point error: 9/10 of 10 is exactly 9, and 1/3 of 3 exactly 1.
    ratios = [
        Fraction(f).limit_denominator().as_integer_ratio() for f in fractions.values()
    ]

    def get_bounding_positions(population: Column) -> list[Column]:
        offsets = [
            (population - 1) * numerator / denominator
            for numerator, denominator in ratios
        ]
        return [
            round_fn(offset) + 1 for offset in offsets for round_fn in (floor, ceil)
        ]

    def interpolate(index: int) -> Column:
        bounds = when(col("pick").isin(2 * index, 2 * index + 1), col(value_col))
        numerator, denominator = ratios[index]
        remainder = ((F.max("population") - 1) * numerator % denominator).cast(
            "decimal(20,14)"
        )
        weight = (remainder / denominator).cast("decimal(14,14)")
        return F.min(bounds) + (F.max(bounds) - F.min(bounds)) * weight

    non_null_df = replace_nan_with_null(df).filter(col(value_col).isNotNull())
    if counted_in:
        counts_df = non_null_df.select(
            *group_cols, value_col, col(counted_in).alias("_count")
        )
    else:
        counts_df = non_null_df.groupBy(*group_cols, value_col).agg(
            count("*").alias("_count")
        )
    bounds_df = SortedRows(counts_df, [value_col], group_cols, "_count").at(
        get_bounding_positions, fixed_groups=fixed_groups
    )
    return bounds_df.groupBy(*group_cols).agg(
        *(interpolate(index).alias(name) for index, name in enumerate(fractions))
    )


@scratch_scope()
def column_quantiles(
    tables: Sequence[DataFrame], fractions: Sequence[float]
) -> dict[str, tuple[Quantile, ...]]:
    """Return quantiles keyed by column name; each is ``None`` if the column has no values."""
    named_fractions = {
        f"q{index}": fraction for index, fraction in enumerate(fractions)
    }
    cells_df = unpivot_numeric_columns(*tables)
    quantiles_df = grouped_quantiles(
        cells_df, "value", ["column_name"], named_fractions, fixed_groups=True
    )
    defaults = {
        name: (None,) * len(fractions) for table in tables for name in table.columns
    }
    return defaults | {
        name: tuple(quantiles) for name, *quantiles in quantiles_df.collect()
    }


def with_quantile_bins(
    df: DataFrame, value_col: str, labels: Sequence[str], output_col: str
) -> DataFrame:
    """Label rows by quantile bin of ``value_col``, lowest first; null stays null.

    A value on a bin edge goes to the lower bin, so ties share a bin.
    """
    fractions = [step / len(labels) for step in range(1, len(labels))]
    edges = column_quantiles([df.select(value_col)], fractions)[value_col]
    column = as_column(value_col)
    label = when(column.isNull() | isnan(column), None)
    for edge, name in zip(edges, labels):
        label = label.when(column <= lit(edge), name)
    return df.withColumn(output_col, label.otherwise(labels[-1]))


def fill_with_group_median(df: DataFrame, value_col: str, group_col: str) -> DataFrame:
    """Impute null and NaN in ``value_col`` with the group median, where ``group_col`` is not null."""
    dtype = df.schema[value_col].dataType
    # Materialize the medians so they are broadcast if small, and otherwise joined in a way that
    # lets adaptive query execution (AQE) split skewed groups.
    medians_df = materialize(
        grouped_quantiles(df, value_col, [group_col], {"_median": 0.5})
    )
    non_nan_value = when(~isnan(value_col), col(value_col))
    return (
        df.join(medians_df, group_col, "left")
        .withColumn(value_col, coalesce(non_nan_value, col("_median").cast(dtype)))
        .select(*(as_column(name) for name in df.columns))
    )
