"""Detect outliers by Tukey's rule: values over ``k`` interquartile ranges beyond the quartiles."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnan, lit, when

from marketloom.functions.columns import as_column
from marketloom.functions.numeric import rounded_percent
from marketloom.operators.cleaning import replace_nan_with_null
from marketloom.operators.frames import aggregate_rows, union_all
from marketloom.operators.quantiles import ColumnQuantiles, Quantile, column_quantiles

TUKEY_K = 1.5


def flag_outliers(df: DataFrame, column: str, k: float = TUKEY_K) -> DataFrame:
    """Add ``lower_fence``, ``upper_fence`` and ``is_outlier``. Null and NaN are not outliers."""
    lower, upper = _tukey_fences(
        *column_quantiles([df.select(column)], [0.25, 0.75])[column], k
    )
    is_outlier = ~isnan(column) & ~col(column).between(lower, upper)
    return df.withColumns(
        {
            "lower_fence": lower.cast("double"),
            "upper_fence": upper.cast("double"),
            "is_outlier": coalesce(is_outlier, lit(False)),
        }
    )


def box_statistics(
    *tables: DataFrame, k: float = TUKEY_K, quartiles: ColumnQuantiles | None = None
) -> DataFrame:
    """Compute box plot statistics per column: quartiles, fences, whiskers and outlier count.

    Pass the three precomputed ``quartiles`` of every column to avoid recomputing them.
    """
    quartiles = quartiles or column_quantiles(tables, [0.25, 0.5, 0.75])

    def build_aggregates(name: str) -> dict[str, Column]:
        q1, median, q3 = quartiles[name]
        lower, upper = _tukey_fences(q1, q3, k)
        value = as_column(name)
        is_inlier = value.between(lower, upper)
        return {
            "column_name": lit(name),
            "q1": lit(q1).cast("double"),
            "median": lit(median).cast("double"),
            "q3": lit(q3).cast("double"),
            "lower_fence": lower.cast("double"),
            "upper_fence": upper.cast("double"),
            "whisker_low": F.min(when(is_inlier, value)),
            "whisker_high": F.max(when(is_inlier, value)),
            "outliers": count_if(~is_inlier),
            "pct_of_rows": rounded_percent(
                count_if(~is_inlier), count("*"), half_even=True
            ),
        }

    return union_all(
        aggregate_rows(
            replace_nan_with_null(table),
            [build_aggregates(name) for name in table.columns],
        )
        for table in tables
    )


def _tukey_fences(q1: Quantile, q3: Quantile, k: float) -> tuple[Column, Column]:
    if q1 is None or q3 is None:
        return lit(None), lit(None)
    margin = (q3 - q1) * (Decimal(str(k)) if isinstance(q1, Decimal) else k)
    return lit(q1 - margin), lit(q3 + margin)
