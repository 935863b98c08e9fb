"""Operators for daily and monthly time series.

Series length is bounded by the date range, not the data volume, so unpartitioned windows are safe.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    date_add,
    explode,
    lag,
    sequence,
    unix_date,
)

from marketloom.functions.numeric import growth_percent


def build_date_spine(df: DataFrame, date_col: Column, output_col: str) -> DataFrame:
    """Return one row per date from the earliest to the latest ``date_col`` in ``df``."""
    bounds_df = df.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    return bounds_df.select(explode(sequence("first", "last")).alias(output_col))


def growth_over_previous(value_col: str, period_col: str) -> Column:
    """Return the percent change from the previous row.

    Missing periods are skipped, and a null period sorts last.
    """
    return growth_percent(
        value_col, lag(value_col).over(Window.orderBy(asc_nulls_last(period_col)))
    )


def trailing_sum(value_col: str, date_col: str, days: int) -> Column:
    """Return the rolling sum of ``value_col`` over ``days`` calendar days ending on ``date_col``."""
    return F.sum(value_col).over(
        Window.orderBy(unix_date(date_col)).rangeBetween(1 - days, 0)
    )


def explode_trailing_windows(
    daily_df: DataFrame, date_col: str, days: int
) -> DataFrame:
    """Emit each daily row once per trailing window containing it, dated at the window's end."""
    return daily_df.withColumn(
        date_col, explode(sequence(date_col, date_add(date_col, days - 1)))
    )
