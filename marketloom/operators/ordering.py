"""Exact, distributed row numbering for data too large to sort in one task.

A window over a whole table, or over a heavily skewed group, runs in a single task. This module
instead sorts rows across the cluster and splits them into blocks. A row's position is the total
size of the preceding blocks plus its position within its block. With ``n`` rows there are about
``sqrt(n)`` blocks of ``sqrt(n)`` rows, so both running sums use small windows.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    exists,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
)

from marketloom.functions.columns import ColumnOrName
from marketloom.sources.scratch import materialize_and_observe

# Low bits that monotonically_increasing_id() uses for the row number; the partition id is above.
_ROW_BITS = 33


class GroupSelection(NamedTuple):
    """A group's total row count and the rows selected from it."""

    population: int = 0
    rows: Sequence[Row] = ()


class SortedRows:
    """``rows`` sorted by ``order`` within each group of ``group_cols``.

    ``order`` must have no ties within a group. Each row occupies ``weight_col`` consecutive
    positions, or one by default. The sorted rows are materialized eagerly because Spark recomputes
    a sort's partitioning for every action.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[ColumnOrName],
        group_cols: Sequence[str] = (),
        weight_col: str | None = None,
    ):
        sorted_df = rows.orderBy(*group_cols, *order).withColumn(
            "_id", monotonically_increasing_id()
        )
        materialized_df, self.n_rows = materialize_and_observe(sorted_df, count("*"))
        self._rows = materialized_df.withColumn(
            "_block", expr(f"_id DIV {math.isqrt(self.n_rows) + 1}")
        )
        self._by = list(group_cols)
        self._span_key = {
            name: f"_of_{index}" for index, name in enumerate([*group_cols, "_block"])
        }
        self._weight = col(weight_col) if weight_col else lit(1)

    def numbered(self) -> DataFrame:
        """Return each row with its group's ``population`` and its last ``position`` (1-based)."""
        return self._number(self._spans())

    def at(
        self,
        positions: Callable[[Column], Sequence[Column]],
        *,
        fixed_groups: bool = False,
    ) -> DataFrame:
        """Return each group's rows at ``positions(population)``; ``pick`` indexes that list.

        Only blocks containing a requested position are numbered. Set ``fixed_groups`` if the groups
        are a few hardcoded labels: the list of those blocks is then small and is broadcast.
        """
        start = col("_before")
        end = col("_before") + col("_size")
        spans_df = (
            self._spans()
            .withColumn("_wanted", array(*positions(col("population"))))
            .filter(
                exists(
                    "_wanted", lambda position: (position > start) & (position <= end)
                )
            )
        )
        last_position = col("position")
        return (
            self._number(broadcast(spans_df) if fixed_groups else spans_df)
            .select("*", posexplode("_wanted").alias("pick", "_position"))
            .filter(
                col("_position").between(
                    last_position - self._weight + 1, last_position
                )
            )
            .drop("_wanted", "_position")
        )

    def collect_at(
        self, positions: Callable[[int], Sequence[int]]
    ) -> dict[tuple, GroupSelection]:
        """Collect each group's size and its rows at ``positions(size)``, ignoring weights.

        Intended for a small number of groups. Ids are consecutive within a sorted partition, so one
        count per group and partition determines the target row ids, and Parquet statistics let the
        scan skip the other data.
        """
        id_ranges = defaultdict(list)
        by_partition = self._rows.groupBy(*self._by, shiftright("_id", _ROW_BITS))
        for *group, _, first_id, size in by_partition.agg(
            F.min("_id"), count("*")
        ).collect():
            id_ranges[tuple(group)].append((first_id, size))

        sizes = {
            group: sum(size for _, size in ranges)
            for group, ranges in id_ranges.items()
        }
        ids = {
            group: [
                _row_id_at_position(sorted(ranges), position)
                for position in positions(sizes[group])
            ]
            for group, ranges in id_ranges.items()
        }
        # Use a short IN list per group: for one long list, Parquet reads every page between the
        # list's minimum and maximum.
        predicates = (col("_id").isin(row_ids) for row_ids in ids.values())
        selected_df = self._rows.filter(reduce(or_, predicates, lit(False)))
        rows = {row["_id"]: row for row in selected_df.collect()}
        return {
            group: GroupSelection(sizes[group], [rows[id_] for id_ in ids[group]])
            for group in ids
        }

    def _spans(self) -> DataFrame:
        """Return the size of each (group, block) span and its offset within the group."""
        block_window = Window.partitionBy(*self._by).orderBy("_block")
        group_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            self._rows.groupBy(*self._by, "_block")
            .agg(F.sum(self._weight).alias("_size"))
            .select(
                *(col(name).alias(alias) for name, alias in self._span_key.items()),
                "_size",
                (F.sum("_size").over(block_window) - col("_size")).alias("_before"),
                F.sum("_size").over(group_window).alias("population"),
            )
        )

    def _number(self, spans_df: DataFrame) -> DataFrame:
        running_window = (
            Window.partitionBy(*self._span_key)
            .orderBy("_id")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        join_condition = [
            col(name).eqNullSafe(col(alias)) for name, alias in self._span_key.items()
        ]
        return (
            self._rows.join(spans_df, join_condition)
            .withColumn(
                "position", col("_before") + F.sum(self._weight).over(running_window)
            )
            .drop("_id", "_block", "_size", "_before", *self._span_key.values())
        )


def _row_id_at_position(id_ranges: Sequence[tuple[int, int]], position: int) -> int:
    for first_id, size in id_ranges:
        if position <= size:
            return first_id + position - 1
        position -= size
    raise IndexError("the position lies beyond the group's last row")
