"""Cleaning of text values and column names."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, when

from marketloom.functions.columns import ColumnOrName, as_column

# The characters that have Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# What exporting tools write into a CSV field that has no value.
NULL_STRINGS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")


def strip(value: ColumnOrName) -> Column:
    """``value`` without white space of any kind at its ends; ``trim`` only removes spaces."""
    return btrim(as_column(value), lit(WHITE_SPACE))


def normalize_null_strings(value: ColumnOrName) -> Column:
    """``value``, or null if it is exactly one of :data:`NULL_WORDS`."""
    value = as_column(value)
    return when(~value.isin(*NULL_STRINGS), value)


def snake_case(name: str) -> str:
    """A header as a column name: 'Purchase Amount (USD)' gives 'purchase_amount_usd'."""
    return "_".join(re.findall(r"\w+", name, flags=re.ASCII)).strip("_").lower()
