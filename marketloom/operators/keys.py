"""Key and join integrity checks. Rows are pre-aggregated by key to avoid skewed joins."""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    greatest,
    lit,
    when,
    xxhash64,
)

from marketloom.functions.columns import alias_columns, verdict
from marketloom.functions.numeric import null_to_zero
from marketloom.operators.frames import (
    aggregate_rows,
    combine_scalars,
    unique_column_name,
    union_all,
    pad_missing_groups,
    with_scalars,
)
from marketloom.operators.presence import with_possible_duplicate_flag
from marketloom.schemas import require_columns

logger = logging.getLogger(__name__)

EXAMPLES_IN_WARNING = 5


class IntegrityError(RuntimeError):
    """Raised when data violates a constraint, such as key uniqueness or an expected row count."""


def count_rows_per_key(df: DataFrame, *key: str) -> DataFrame:
    """Count rows per value of ``key`` as ``n_rows``. Nulls are grouped together."""
    require_columns(df, key)
    return df.groupBy(*key).agg(F.count("*").alias("n_rows"))


def duplicate_keys(df: DataFrame, *key: str) -> DataFrame:
    """Return the values of ``key`` that occur more than once, with ``n_rows`` and ``repeats``."""
    duplicates_df = count_rows_per_key(
        _find_duplicate_candidates(df, *key), *key
    ).filter(col("n_rows") > 1)
    return duplicates_df.withColumn("repeats", col("n_rows") - 1)


def warn_of_duplicates(duplicates_df: DataFrame) -> bool:
    """Log the result of :func:`duplicate_keys` with examples; return whether duplicates exist."""
    key = duplicates_df.drop("n_rows", "repeats").columns
    top_keys_df = duplicates_df.orderBy(desc("repeats"), *key).limit(
        EXAMPLES_IN_WARNING
    )
    examples = with_scalars(
        top_keys_df, duplicates_df.agg(F.sum("repeats").alias("total"))
    ).collect()
    if examples:
        example_keys = [
            "/".join(str(row[column]) for column in key) for row in examples
        ]
        logger.warning(
            "%s has %d repeats, such as %s",
            "/".join(key),
            examples[0].total,
            example_keys,
        )
    return bool(examples)


def uniqueness(df: DataFrame, *key: str, profile: DataFrame | None = None) -> DataFrame:
    """Return one row comparing the row count of ``df`` with its distinct key count.

    A null in a single-column key cannot identify a row, so it counts as a duplicate. In a composite
    key, null is treated as a regular value. Pass the stored, exact column ``profile`` of ``df`` to
    reuse the row and distinct counts of a string column.
    """
    has_key = col(key[0]).isNotNull() if len(key) == 1 else lit(True)
    duplicates_df = duplicate_keys(df.filter(has_key), *key)
    duplicate_total_df = duplicates_df.agg(
        null_to_zero(F.sum("repeats")).alias("repeats")
    )
    if profile is not None and (key[0], "string") in df.dtypes:
        n_rows = col("non_null") + col("nulls")
        n_distinct = (
            col("n_unique") if len(key) == 1 else n_rows - duplicate_total_df.scalar()
        )
        key_profile_df = profile.filter(col("column_name") == key[0])
        counts_df = key_profile_df.select(
            *alias_columns(n_rows=n_rows, n_distinct=n_distinct)
        )
    else:
        counts_df = combine_scalars(
            df.agg(*alias_columns(n_rows=F.count("*"), n_keyed=count_if(has_key))),
            duplicate_total_df,
        ).select("n_rows", (col("n_keyed") - col("repeats")).alias("n_distinct"))
    n_duplicates = col("n_rows") - col("n_distinct")
    return counts_df.withColumns(
        {"duplicates": n_duplicates, "status": verdict(n_duplicates == 0)}
    )


def join_fanout(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str | None = None
) -> DataFrame:
    """Return one row with the row count a left join would produce, without running that join."""
    right_key = right_key or left_key
    duplicates_df = duplicate_keys(right, right_key).select(
        col(right_key).alias(left_key), col("n_rows").alias("matches")
    )
    key_counts_df = count_rows_per_key(left, left_key).join(
        duplicates_df, left_key, "left"
    )
    return key_counts_df.agg(
        null_to_zero(F.sum("n_rows")).alias("rows_before"),
        null_to_zero(F.sum(col("n_rows") * coalesce("matches", lit(1)))).alias(
            "rows_after"
        ),
        F.count("matches").alias("fanout_keys"),
    ).withColumn("status", verdict(col("rows_after") == col("rows_before")))


def violations(df: DataFrame, **checks: Column) -> DataFrame:
    """Return a ``check_name, violations`` row per named aggregate over ``df``; null becomes 0."""
    rows = [
        {"check_name": lit(name), "violations": null_to_zero(n)}
        for name, n in checks.items()
    ]
    return aggregate_rows(df, rows)


def key_checks(
    parents: Mapping[str, DataFrame], child: DataFrame | None = None
) -> DataFrame:
    """Count primary and foreign key violations on ``<entity>_id`` for each parent table.

    ``<entity>_pk`` counts duplicate rows beyond the first per id. Given a ``child``,
    ``<entity>_fk`` counts child rows whose non-null id is missing from the parent. All ids are
    unioned and aggregated together, so any number of keys takes the same few steps and no join
    on ids is needed.
    """

    def unpivot_ids(
        table: DataFrame, entities: Iterable[str], is_parent: bool
    ) -> DataFrame:
        ids_df = table.selectExpr(
            *(f"string({name}_id) AS {name}" for name in entities)
        )
        return ids_df.unpivot([], None, "entity", "id").withColumn(
            "is_parent", lit(is_parent)
        )

    id_dfs = [unpivot_ids(table, [entity], True) for entity, table in parents.items()]
    parent_count = col("defined")
    child_count = col("used")
    violation_counts = {"pk": F.sum(greatest(parent_count - 1, lit(0)))}
    if child is None:
        id_dfs = [_find_duplicate_candidates(union_all(id_dfs), "entity", "id")]
    else:
        id_dfs.append(unpivot_ids(child, parents, False).dropna(subset="id"))
        violation_counts["fk"] = F.sum(when(parent_count == 0, child_count))

    id_counts_df = (
        union_all(id_dfs)
        .groupBy("entity", "id")
        .agg(
            *alias_columns(
                defined=count_if("is_parent"), used=count_if(~col("is_parent"))
            )
        )
    )
    return (
        pad_missing_groups(id_counts_df, "entity", parents)
        .groupBy("entity")
        .agg(
            *(
                null_to_zero(count).alias(kind)
                for kind, count in violation_counts.items()
            )
        )
        .unpivot("entity", None, "kind", "violations")
        .select(concat_ws("_", "entity", "kind").alias("check_name"), "violations")
    )


def fanout_check(
    name: str, left: DataFrame, right: DataFrame, join_key: str
) -> DataFrame:
    """Build a check that counts the extra rows a left join on ``join_key`` would produce."""
    duplicates_df = duplicate_keys(right, join_key).select(join_key, "repeats")
    if duplicates_df.isEmpty():
        # Common case: with no duplicate keys, skip scanning the larger left table.
        left = left.limit(0)
    extra_rows = F.sum(col("n_rows") * col("repeats"))
    return violations(
        count_rows_per_key(left, join_key).join(duplicates_df, join_key),
        **{name: extra_rows},
    )


def with_check_status(checks: DataFrame) -> DataFrame:
    """Mark each row of ``check_name, violations`` as passed or failed."""
    return checks.withColumn("status", verdict(col("violations") == 0))


def failed_checks(checks: DataFrame) -> dict[str, int]:
    """Run the checks and return the violation count of each failed check."""
    return {
        row.check_name: row.violations for row in checks.collect() if row.violations
    }


def enforce_checks(checks: DataFrame) -> None:
    """Raise :class:`IntegrityError` if any of the checks finds a violation."""
    failures = failed_checks(checks)
    if failures:
        raise IntegrityError(f"violations found: {failures}")


def lookup(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Left join on ``join_key``, raising :class:`IntegrityError` if the join would fan out."""
    enforce_checks(fanout_check(f"{join_key}_join", left, right, join_key))
    return left.join(right, join_key, "left")


def key_name(key: Sequence[str]) -> str:
    """Format a key for display in reports."""
    return key[0] if len(key) == 1 else f"({', '.join(key)})"


def _find_duplicate_candidates(df: DataFrame, *key: str) -> DataFrame:
    """Return all rows with a duplicate key, plus a few false positives.

    A key with a unique hash must itself be unique. The table is scanned a second time only if
    some hash is duplicated.
    """
    require_columns(df, key)
    # Spark cannot hash maps, and strings that are equal under a collation may hash differently.
    hashable_cols = (
        name
        for name, (_, dtype) in zip(key, df.select(*key).dtypes)
        if "map<" not in dtype and "collate" not in dtype
    )
    flag_col = unique_column_name(df, "may_repeat")
    flagged_df = with_possible_duplicate_flag(
        df, df, xxhash64(lit(0), *hashable_cols), flag_col, how="inner"
    )
    return flagged_df.filter(col(flag_col)).drop(flag_col)
