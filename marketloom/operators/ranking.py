"""Top-n, percent rank and ntile operators that avoid sorting a table in a single partition."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from decimal import Decimal
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc_nulls_first,
    greatest,
    lit,
    when,
)

from marketloom.functions.columns import alias_columns
from marketloom.operators.ordering import GroupSelection, SortedRows
from marketloom.sources.scratch import scratch_scope


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1.

    Spark keeps only ``n`` rows per group in each task before the shuffle, so skew is cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def top_n_by_dense_rank(
    df: DataFrame, value_col: str, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return all rows with the ``n`` highest distinct values, dense-ranked. Nulls rank highest."""
    descending = desc_nulls_first("_level")
    top_values = (
        df.select(col(value_col).alias("_level"))
        .distinct()
        .orderBy(descending)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(descending)))
    )
    return df.join(
        broadcast(top_values), col(value_col).eqNullSafe(col("_level"))
    ).drop("_level")


def top_percent(
    df: DataFrame, value_col: str, key_col: str, share: float, tiles: int
) -> DataFrame:
    """Return rows whose percent rank by ``value_col`` is at least ``1 - share``.

    Nulls rank highest. Adds ``n_lower`` (the number of rows with a smaller value), ``population``
    and ``tile``, which is ``ntile(tiles)`` ordered by value and then by the unique ``key_col``.
    """
    sorted_rows = SortedRows(df, [asc_nulls_last(value_col), asc_nulls_last(key_col)])
    ranked = sorted_rows.numbered()
    boundaries = _ntile_boundaries(tiles, sorted_rows.n_rows)
    position = col("position")
    population = col("population")
    threshold = lit(1 - Decimal(str(share))) * greatest(population - 1, lit(1))
    top_values = (
        ranked.groupBy(col(value_col).alias("_level"), "population")
        .agg((F.min(position) - 1).alias("n_lower"))
        .filter(col("n_lower") >= threshold)
        .drop("population")
    )
    return (
        ranked.filter(position > threshold)
        .join(top_values, col(value_col).eqNullSafe(col("_level")))
        .drop("_level")
        .withColumn(
            "tile", bucket_number(position > boundary for boundary in boundaries)
        )
    )


def with_ntiles(
    df: DataFrame,
    metrics: Mapping[str, Column],
    tie_break: str,
    tiles: int,
    nulls_first: Collection[str] = (),
) -> DataFrame:
    """Add SQL's ``ntile(tiles)`` per metric, ordered by the metric and the unique ``tie_break``.

    Nulls sort last, except for the metrics listed in ``nulls_first``.
    """
    values = _unpivot_metrics(df, metrics, tie_break)
    boundaries = _find_boundary_rows(
        values, partial(_ntile_boundaries, tiles), nulls_first
    )
    return df.withColumns(
        {
            name: _assign_bucket(
                metric, tie_break, boundaries[name].rows, name in nulls_first
            )
            for name, metric in metrics.items()
        }
    )


def with_rank_scores(
    df: DataFrame, metrics: Mapping[str, Column], tie_break: str, levels: int
) -> DataFrame:
    """Add a score from 1 to ``levels`` for each named metric; higher values score higher.

    Among ``n`` non-null values, rank ``r`` scores ``max(1, ceil(levels * (r - 1) / (n - 1)))``.
    Ties are broken by the unique ``tie_break``, so equal values may score differently. Nulls, and
    metrics with fewer than two non-null values, get the middle score.
    """
    values = _unpivot_metrics(df, metrics, tie_break).filter(col("value").isNotNull())
    boundaries = _find_boundary_rows(values, partial(_score_boundaries, levels))
    default_score = lit(middle_score(levels))

    def score(metric: Column, selection: GroupSelection) -> Column:
        if selection.population < 2:
            return default_score
        return when(metric.isNull(), default_score).otherwise(
            _assign_bucket(metric, tie_break, selection.rows)
        )

    return df.withColumns(
        {name: score(metric, boundaries[name]) for name, metric in metrics.items()}
    )


def middle_score(levels: int) -> int:
    """Return the default score for a value that cannot be ranked."""
    return levels // 2 + 1


def bucket_number(exceeds_boundaries: Iterable[Column]) -> Column:
    """Return a row's 1-based bucket number, given whether it exceeds each bucket boundary."""
    return sum((exceeds.cast("int") for exceeds in exceeds_boundaries), lit(1))


def _unpivot_metrics(
    df: DataFrame, metrics: Mapping[str, Column], tie_break: str
) -> DataFrame:
    wide = df.select(col(tie_break).alias("tie_break"), *alias_columns(**metrics))
    return wide.unpivot("tie_break", None, "name", "value")


@scratch_scope()
def _find_boundary_rows(
    values: DataFrame,
    ends: Callable[[int], list[int]],
    nulls_first: Collection[str] = (),
) -> dict[str, GroupSelection]:
    """Collect the upper boundary row of every bucket but the last, per metric, in a single sort."""
    is_leading_null = col("value").isNull() & col("name").isin(list(nulls_first))
    order_by = [asc_nulls_last("value"), asc_nulls_last("tie_break")]
    sorted_rows = SortedRows(
        values,
        [is_leading_null.desc(), *order_by] if nulls_first else order_by,
        ["name"],
    )
    return defaultdict(
        GroupSelection,
        {
            name: selection
            for (name,), selection in sorted_rows.collect_at(ends).items()
        },
    )


def _assign_bucket(
    metric: Column,
    tie_break: str,
    boundary_rows: Sequence[Row],
    nulls_first: bool = False,
) -> Column:
    """Assign buckets by comparing against the few boundary rows, to avoid joining ranks back."""
    return bucket_number(
        _sorts_after(metric, row.value, nulls_first)
        | (
            metric.eqNullSafe(lit(row.value))
            & _sorts_after(col(tie_break), row.tie_break)
        )
        for row in boundary_rows
    )


def _sorts_after(column: Column, value: Any, nulls_first: bool = False) -> Column:
    """Return whether ``column`` sorts after ``value``; either may be null."""
    if value is None:
        return column.isNotNull() & lit(nulls_first)
    return coalesce(column > lit(value), lit(not nulls_first))


def _ntile_boundaries(tiles: int, population: int) -> list[int]:
    size, remainder = divmod(population, tiles)
    return [size * tile + min(remainder, tile) for tile in range(1, tiles)]


def _score_boundaries(levels: int, population: int) -> list[int]:
    return [(population - 1) * score // levels + 1 for score in range(1, levels)]
