"""Clean column names, strings and missing values."""

import logging
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from marketloom.functions.columns import as_column
from marketloom.functions.dates import TIME_SUFFIXES, parse_timestamp
from marketloom.functions.numeric import nan_to_null
from marketloom.functions.text import snake_case, strip

logger = logging.getLogger(__name__)

FLOATING_TYPES = ("float", "double")


def normalize_names(df: DataFrame) -> DataFrame:
    """Convert column names to lower snake case, raising ``ValueError`` on a name collision."""
    names = [snake_case(name) for name in df.columns]
    collisions = [name for name, count in Counter(names).items() if count > 1]
    if collisions:
        raise ValueError(
            f"several of the columns {df.columns} would be named {collisions}"
        )
    return df if names == df.columns else df.toDF(*names)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in FLOATING_TYPES]
    return (
        df.withColumns({name: nan_to_null(name) for name in float_cols})
        if float_cols
        else df
    )


def clean_table(df: DataFrame, *, parse_times: bool = False) -> DataFrame:
    """Normalize column names and trim all string columns. This operation is idempotent.

    With ``parse_times``, string columns named ``*_date`` or ``*_timestamp`` are parsed as
    timestamps, and unparseable values become null. Each renamed column is logged as a warning.
    """
    renamed_df = normalize_names(df)
    for old_name, new_name in zip(df.columns, renamed_df.columns):
        if old_name != new_name:
            logger.warning("column %r is renamed to %r", old_name, new_name)
    string_cols = [name for name, dtype in renamed_df.dtypes if dtype == "string"]
    timestamp_cols = [
        name for name in string_cols if parse_times and name.endswith(TIME_SUFFIXES)
    ]
    trimmed_df = renamed_df.withColumns({name: strip(name) for name in string_cols})
    return trimmed_df.withColumns(
        {name: parse_timestamp(name) for name in timestamp_cols}
    )


def check_columns_equal(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return one row reporting whether two columns always match. Nulls count as mismatches."""
    n_different = F.count("*") - count_if(as_column(left_col) == as_column(right_col))
    return df.agg(
        F.count("*").alias("n_rows"),
        n_different.alias("n_different"),
        (n_different == 0).alias("all_equal"),
    )
