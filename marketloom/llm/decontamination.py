"""Detect benchmark items in a corpus, even when their numbers, names and units have been changed.

Each text is tokenized twice: literally, ignoring case and punctuation, and as a template in which
numbers, names and units are typed slots. Token windows (n-grams) of both variants are hashed and
joined with those of the benchmark. A template match counts only if its slots are substituted
consistently: equal values in the item are equal in the document, and distinct names stay distinct.

The corpus is never exploded. A bounded-size Bloom filter prefilters windows within each task, and
the join then removes false positives.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    bool_and,
    bool_or,
    col,
    collect_set,
    expr,
    flatten,
    least,
    lit,
    make_valid_utf8,
    sequence,
    size,
    sort_array,
)

from marketloom.functions.columns import alias_columns
from marketloom.llm.frames import join_results, document_key, stored, text_bytes
from marketloom.llm.words import (
    byte_table,
    hash_each,
    hash_spans,
    hash_windows,
    positions_within,
    sizes_to_offsets,
    runs,
    split_words,
)

LITERAL, NUMBER, NAME, UNIT = range(4)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed and currency. Unit names also match with a plural "s".
UNIT_SYMBOLS = (
    "mm cm m km ft yd mi mg g kg lb lbs oz ml l sec min hr hrs mph kph usd eur".split()
)
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot
    feet yard mile milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre
    cup pint quart gallon second minute hour day week month year degree percent cent dollar euro
    peso rupee yen
""".split()

# Common sentence-initial words in questions, which are not treated as names when capitalized.
SENTENCE_OPENERS = """
    a after all also although an and answer are as assume at because before both but by calculate
    can choose compute consider determine did do does during each every explain find finally first
    for from given he her his how however i if in is it its later let my next no not now of on or
    our question select she since so solve some suppose that the their then there these they this
    those to today was we were what when where which while who whose why will with write yes
    yesterday you your
""".split()

_SEPARATORS = byte_table(rb"[^0-9A-Za-z\x80-\xFF]")
# Multi-byte UTF-8 separators: Latin-1 symbols; general punctuation and currency symbols.
_WIDE_SEPARATORS = (
    (rb"\xC2[\x80-\xBF]", b"  "),
    (rb"\xE2[\x80-\x82][\x80-\xBF]", b"   "),
)

# The Bloom filter has one 64-bit word per window, from 512 KiB up to 128 MiB. A larger benchmark
# only increases the number of false positives that reach the join.
_FILTER_WORDS = (1 << 16, 1 << 24)
# Offsets of the 6-bit fields in a window's hash that select which bits to set in its filter word.
_FILTER_SHIFTS = (40, 46, 52, 58)

_WINDOW_SCHEMA = """
    id long, text_hash long, templated boolean, window long, place long, n_tokens long,
    start_byte long, end_byte long, kinds array<byte>, values array<long>
"""


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_tokens: int = 13,
    min_share: float = 0.6,
    min_item_tokens: int = 4,
) -> DataFrame:
    """Return one row per document (``doc_id, text_hash``) and leaked benchmark ``item_id``.

    An item is leaked if matching windows of ``window`` tokens together cover at least
    ``min_tokens`` of its tokens, or a ``min_share`` fraction of them. An item shorter than
    ``window`` is a single window and must match in full. Items with fewer than ``min_item_tokens``
    tokens, including null and empty items, are ignored.

    A template window that is mostly slots is extended until it contains ``window / 2`` literal
    tokens. An item with fewer literals, such as a row of numbers, would match unrelated text as a
    template, so if it is mostly slots it is only matched literally.

    Each row has the item's ``coverage``, the ``start_byte`` and ``end_byte`` of the match in the
    document's UTF-8 text, and ``reparameterised``, which is true if only the template matched. Null
    and empty documents never match. Null ids are reported as null; duplicates are reported once.
    """
    items = _prepare_texts(benchmark, "item_id").distinct()
    index = stored(
        _extract_windows(
            items, lambda tokens: _select_item_windows(tokens, window, min_item_tokens)
        )
    )
    # A length of ``window + 1`` is a sentinel for all extended windows.
    sizes = index.select(least(size("kinds"), lit(window + 1)))
    lengths = [length for (length,) in sizes.distinct().collect()]
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(index))
    candidates = _extract_windows(
        _prepare_texts(docs, "doc_id"),
        lambda tokens: _select_candidate_windows(tokens, window, lengths, bloom.value),
    )

    pair_keys = ["doc_id", "text_hash", "item_id"]
    span_aggs = alias_columns(
        start_byte=F.min("start_byte"), end_byte=F.max("end_byte")
    )
    return (
        _aggregate_alignments(candidates, index)
        .filter(_has_consistent_slots(col("slots")))
        .groupBy(*pair_keys, "item_hash", "templated", "n_tokens")
        .agg(size(_collect_array_union("covered")).alias("n_covered"), *span_aggs)
        .withColumn("coverage", col("n_covered") / col("n_tokens"))
        .filter((col("n_covered") >= min_tokens) | (col("coverage") >= min_share))
        .groupBy(*pair_keys)
        .agg(
            *alias_columns(
                coverage=F.max("coverage"), reparameterised=bool_and("templated")
            ),
            *span_aggs,
        )
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Add ``contaminated``, sorted ``item_ids``, the maximum ``coverage`` and ``reparameterised``.

    Every row of ``docs`` is returned, flagged based on its own text as described in
    :func:`find_benchmark_leaks`. No rows are flagged if the benchmark is empty.
    """
    join_key = document_key()
    leaks = (
        find_benchmark_leaks(docs, benchmark, **kwargs)
        .groupBy(*join_key)
        .agg(
            lit(True).alias("contaminated"),
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            bool_or("reparameterised").alias("reparameterised"),
        )
    )
    defaults = {
        "contaminated": lit(False),
        "item_ids": array(),
        "coverage": lit(0.0),
        "reparameterised": lit(False),
    }
    return join_results(docs, stored(leaks), join_key, defaults)


def _prepare_texts(table: DataFrame, id_column: str) -> DataFrame:
    return table.select(
        col(id_column).cast("long").alias("id"),
        document_key()["text_hash"].alias("text_hash"),
        text_bytes(make_valid_utf8("text")).alias("text"),
    )


def _aggregate_alignments(candidates: DataFrame, index: DataFrame) -> DataFrame:
    """Collect covered positions and slots of matching windows per document, item and offset."""
    doc = candidates.alias("doc")
    item = index.alias("item")
    item_position = col("item.place")
    substitutions = arrays_zip(
        *alias_columns(
            kind=col("item.kinds"), was=col("item.values"), now=col("doc.values")
        )
    )
    group_keys = alias_columns(
        doc_id=col("doc.id"),
        text_hash=col("doc.text_hash"),
        item_id=col("item.id"),
        item_hash=col("item.text_hash"),
        n_tokens=col("item.n_tokens"),
        shift=col("doc.place") - item_position,
    )
    return (
        doc.join(item, ["window", "templated"])
        .groupBy("templated", *group_keys)
        .agg(
            _collect_array_union(
                sequence(item_position, item_position + size("item.kinds") - 1)
            ).alias("covered"),
            _collect_array_union(
                F.filter(substitutions, lambda token: token["kind"] != LITERAL)
            ).alias("slots"),
            F.min("doc.start_byte").alias("start_byte"),
            F.max("doc.end_byte").alias("end_byte"),
        )
    )


def _has_consistent_slots(slots: Column) -> Column:
    """Check that each item value maps to one document value and distinct names stay distinct."""
    names = F.filter(slots, lambda slot: slot["kind"] == NAME)
    return (size(array_distinct(slots["was"])) == size(slots)) & (
        size(array_distinct(names["now"])) == size(names)
    )


def _collect_array_union(arrays: Column | str) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _build_bloom_filter(index: DataFrame) -> np.ndarray:
    n_words = int(np.clip(1 << index.count().bit_length(), *_FILTER_WORDS))
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int((window >> {shift}) & 63))" for shift in _FILTER_SHIFTS
    )
    word_index = col("window").bitwiseAND(n_words - 1)
    word_indices, bitmasks = (
        index.groupBy(word_index).agg(bit_or(expr(bitmask_sql))).toArrow().columns
    )
    bloom = np.zeros(n_words, np.uint64)
    bloom[word_indices.to_numpy()] = bitmasks.to_numpy().view(np.uint64)
    return bloom


@dataclass(frozen=True)
class _Tokens:
    """The literal or templated tokenization of a chunk of texts.

    ``bounds``, ``extents`` and ``text_starts`` have the same meaning as in ``Words``.
    """

    templated: bool
    kinds: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    extents: np.ndarray
    text_starts: np.ndarray

    def windows(self, length: int) -> np.ndarray:
        """Hash the window starting at each token. Slots are hashed by kind, not by value."""
        return hash_windows(self._symbols(), length)

    def lengthened_windows(
        self, length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extend the windows that are mostly slots and return their starts, ends and hashes.

        Each is extended forwards, and separately backwards, until it has ``length / 2`` literals.
        """
        is_literal = self.kinds == LITERAL
        min_literals = (length + 1) // 2
        literal_positions = np.flatnonzero(is_literal)
        prefix_counts = sizes_to_offsets(is_literal)
        slot_heavy = np.flatnonzero(
            prefix_counts[length:] - prefix_counts[:-length] < min_literals
        )
        forward_starts = slot_heavy[
            prefix_counts[slot_heavy] + min_literals <= len(literal_positions)
        ]
        backward_ends = (
            slot_heavy[prefix_counts[slot_heavy + length] >= min_literals] + length
        )
        starts = np.concatenate(
            [
                forward_starts,
                literal_positions[prefix_counts[backward_ends] - min_literals],
            ]
        )
        ends = np.concatenate(
            [
                literal_positions[prefix_counts[forward_starts] + min_literals - 1] + 1,
                backward_ends,
            ]
        )
        return starts, ends, hash_spans(self._symbols(), starts, ends)

    def _symbols(self) -> np.ndarray:
        return np.where(
            self.kinds == LITERAL, self.values, self.kinds.astype(np.uint64)
        )


# Windows selected from a tokenization, as (length or lengths, start positions, hashes).
_WindowSelection = Iterator[tuple[int | np.ndarray, np.ndarray, np.ndarray]]


def _select_item_windows(
    tokens: _Tokens, window: int, min_item_tokens: int
) -> _WindowSelection:
    """Select full-length windows and entire short items.

    Windows that are mostly slots would match unrelated text, so they are extended.
    """
    sizes = np.diff(tokens.bounds)
    n_slots = np.concatenate([[0], np.cumsum(tokens.kinds != LITERAL)])
    for length in range(min(min_item_tokens, window), window + 1):
        hashes = tokens.windows(length)
        starts = (
            np.arange(len(hashes))
            if length == window
            else tokens.bounds[:-1][sizes == length]
        )
        starts = starts[2 * (n_slots[starts + length] - n_slots[starts]) <= length]
        yield length, starts, hashes[starts]

    # Skip windows that start or end inside a run of slots: they add no coverage, and would make
    # the output quadratic in the size of a table in the text.
    starts, ends, hashes = tokens.lengthened_windows(window)
    on_boundary = (tokens.kinds[starts] == LITERAL) | np.isin(starts, tokens.bounds)
    on_boundary &= (tokens.kinds[ends - 1] == LITERAL) | np.isin(ends, tokens.bounds)
    yield (ends - starts)[on_boundary], starts[on_boundary], hashes[on_boundary]


def _select_candidate_windows(
    tokens: _Tokens, window: int, lengths: Sequence[int], bloom: np.ndarray
) -> _WindowSelection:
    for length in lengths:
        if length <= window:
            hashes = tokens.windows(length)
            starts = _probe_bloom_filter(hashes, bloom)
            yield length, starts, hashes[starts]
        elif tokens.templated:
            starts, ends, hashes = tokens.lengthened_windows(window)
            hits = _probe_bloom_filter(hashes, bloom)
            yield (ends - starts)[hits], starts[hits], hashes[hits]


def _probe_bloom_filter(hashes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    words = bloom[hashes & np.uint64(len(bloom) - 1)]
    hits = np.flatnonzero(words)
    for shift in _FILTER_SHIFTS:
        bit = (hashes[hits] >> np.uint64(shift)) & np.uint64(63)
        hits = hits[(words[hits] >> bit) & np.uint64(1) == 1]
    return hits


def _extract_windows(
    texts: DataFrame, select_windows: Callable[[_Tokens], _WindowSelection]
) -> DataFrame:
    """Return one row per selected window, for both tokenizations of each text."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_offset, chunk in runs(batch["text"]):
                for tokens in _tokenize_variants(chunk):
                    for selection in select_windows(tokens):
                        yield _build_window_batch(
                            batch.slice(row_offset), tokens, *selection
                        )

    return texts.mapInArrow(scan_partition, _WINDOW_SCHEMA)


def _build_window_batch(
    texts: pa.RecordBatch,
    tokens: _Tokens,
    length: int | np.ndarray,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    text_indices = np.searchsorted(tokens.bounds, starts, "right") - 1
    in_bounds = starts + length <= tokens.bounds[text_indices + 1]
    text_indices = text_indices[in_bounds]
    starts = starts[in_bounds]
    hashes = hashes[in_bounds]
    length = np.broadcast_to(length, in_bounds.shape)[in_bounds]
    list_offsets = sizes_to_offsets(length)
    token_indices = np.repeat(starts, length) + positions_within(list_offsets)
    return pa.record_batch(
        {
            "id": texts["id"].take(text_indices),
            "text_hash": texts["text_hash"].take(text_indices),
            "templated": np.full(len(starts), tokens.templated),
            "window": hashes.view(np.int64),
            "place": starts - tokens.bounds[text_indices],
            "n_tokens": np.diff(tokens.bounds)[text_indices],
            "start_byte": tokens.extents[starts, 0] - tokens.text_starts[text_indices],
            "end_byte": tokens.extents[starts + length - 1, 1]
            - tokens.text_starts[text_indices],
            "kinds": pa.ListArray.from_arrays(
                list_offsets, tokens.kinds[token_indices]
            ),
            "values": pa.ListArray.from_arrays(
                list_offsets, tokens.values[token_indices].view(np.int64)
            ),
        }
    )


def _tokenize_variants(texts: Sequence[bytes]) -> Iterator[_Tokens]:
    """Yield the literal tokenization, then the templated one."""
    for pattern, spaces in _WIDE_SEPARATORS:
        texts = [re.sub(pattern, spaces, text) for text in texts]
    words = split_words(texts, _SEPARATORS)
    vocab = words.vocabulary.cast(pa.large_string())
    vocab_lower = pc.utf8_lower(vocab)
    values = hash_each(vocab_lower)[words.codes]
    kinds = _classify_tokens(vocab, vocab_lower)[words.codes]
    yield _Tokens(
        False,
        np.zeros_like(kinds),
        values,
        words.bounds,
        words.extents,
        words.text_starts,
    )

    # Merge same-kind slots one byte apart, so "1,250.5" is one number and "Mary Jane" one name.
    is_token_start = np.ones(len(kinds) + 1, bool)
    gaps = words.extents[1:, 0] - words.extents[:-1, 1]
    is_token_start[1:-1] = (
        (kinds[1:] == LITERAL) | (kinds[1:] != kinds[:-1]) | (gaps > 1)
    )
    is_token_start[words.bounds] = True
    token_offsets = np.flatnonzero(is_token_start)
    first = token_offsets[:-1]
    last = token_offsets[1:] - 1
    # Identify a name by its last word, since the first may just be a capitalized sentence opener.
    merged_values = np.where(
        kinds[first] == NAME, values[last], np.add.reduceat(values, first)
    )
    extents = np.stack([words.extents[first, 0], words.extents[last, 1]], axis=1)
    bounds = np.searchsorted(token_offsets, words.bounds)
    yield _Tokens(True, kinds[first], merged_values, bounds, extents, words.text_starts)


def _classify_tokens(vocab: pa.Array, vocab_lower: pa.Array) -> np.ndarray:
    def is_in(*words: str) -> np.ndarray:
        return np.asarray(pc.is_in(vocab_lower, pa.array(words, vocab_lower.type)))

    first_char = pc.utf8_slice_codeunits(vocab, 0, 1)
    kind_masks = {
        NUMBER: np.asarray(pc.utf8_is_digit(first_char)) | is_in(*NUMBER_WORDS),
        UNIT: is_in(*UNIT_SYMBOLS, *UNIT_NAMES, *(f"{unit}s" for unit in UNIT_NAMES)),
        NAME: np.asarray(pc.utf8_is_upper(first_char)) & ~is_in(*SENTENCE_OPENERS),
    }
    return np.select(list(kind_masks.values()), list(kind_masks), LITERAL).astype(
        np.int8
    )
