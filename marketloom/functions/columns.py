"""Small helpers for naming, recoding and capping columns."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at, when

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Convert ``value`` to a Column. Names are treated literally, including dots and backticks."""
    return value if isinstance(value, Column) else col(quoted(value))


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def recode(
    value: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up ``value`` in a small literal map, returning ``default`` if unmatched or null."""
    lookup_map = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return coalesce(try_element_at(lookup_map, as_column(value)), lit(default))


def cap(value: ColumnOrName, upper: Any) -> Column:
    """Cap ``value`` at ``upper``. Unlike ``least``, this preserves nulls."""
    value = as_column(value)
    return when(value > lit(upper), lit(upper)).otherwise(value)


def verdict(passed: Column) -> Column:
    """Return 'PASS' where ``passed`` is true, otherwise 'FAIL'."""
    return when(passed, "PASS").otherwise("FAIL")
