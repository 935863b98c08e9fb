"""Find the rows of a table that may have a match in another table, without shuffling those rows.

The other table's keys are hashed into a Bloom filter: a table of 64-bit words whose size is bounded,
so it can always be broadcast. It has no false negatives. It does have a few false positives, and
more beyond roughly ten million keys, so it must be followed by an exact join or count.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from marketloom.functions.columns import as_column
from marketloom.operators.frames import unique_column_name

# The Bloom filter has at most 2 ** 20 words.
WORD_NUMBER_BITS = 20
_BITS_PER_KEY = 3


def with_match_flag(
    df: DataFrame,
    other: DataFrame,
    keys: Mapping[str, Column],
    name: str,
    how: str = "left",
) -> DataFrame:
    """Add the flag ``name``, which is false only if no row of ``other`` has an identical key.

    ``keys`` maps each key column of ``other`` to its expression in ``df``; matching is null-safe.
    Set ``how`` to 'inner' if only the flagged rows are needed. Adaptive query execution (AQE) then
    skips scanning ``df`` if ``other`` is empty.
    """
    digest_col, word_col, bits_col = (
        unique_column_name(df, f"filter_{part}") for part in ("digest", "word", "bits")
    )
    probe_keys = (value.cast(other.schema[key].dataType) for key, value in keys.items())
    word_index, bit_mask = _bloom_word_and_mask(col(digest_col))
    bloom_df = (
        other.select(xxhash64(*map(as_column, keys)).alias(digest_col))
        .groupBy(word_index.alias(word_col))
        .agg(bit_or(bit_mask).alias(bits_col))
    )
    return (
        df.withColumn(digest_col, xxhash64(*probe_keys))
        .join(broadcast(bloom_df), word_index == col(word_col), how)
        .withColumn(name, coalesce(bits_col, lit(0)).bitwiseAND(bit_mask) == bit_mask)
        .drop(digest_col, word_col, bits_col)
    )


def split_by_possible_match(
    df: DataFrame, other: DataFrame, keys: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may have a match in ``other`` and rows that definitely do not."""
    flag_col = unique_column_name(df, "may_match")
    flagged_df = with_match_flag(df, other, keys, flag_col)
    return flagged_df.filter(col(flag_col)).drop(flag_col), flagged_df.filter(
        ~col(flag_col)
    ).drop(flag_col)


def filter_possible_matches(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Prefilter ``df`` to rows that may match ``other`` on the join key ``key``."""
    return split_by_possible_match(df, other, {key: as_column(key)})[0]


def with_possible_duplicate_flag(
    df: DataFrame, reference_df: DataFrame, digest: Column, name: str, how: str = "left"
) -> DataFrame:
    """Add the flag ``name``: false only if the row's ``digest`` is not duplicated in ``reference_df``.

    Only the digests are shuffled, which is much cheaper than shuffling long keys.
    See :func:`with_match_flag` for ``how``.
    """
    duplicates_df = (
        reference_df.groupBy(digest.alias("digest")).count().filter(col("count") > 1)
    )
    return with_match_flag(df, duplicates_df, {"digest": digest}, name, how)


def _bloom_word_and_mask(digest: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a hash."""
    shifts = (
        shiftright(digest, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts)
    return shiftrightunsigned(digest, 64 - WORD_NUMBER_BITS), reduce(
        Column.bitwiseOR, bits
    )
