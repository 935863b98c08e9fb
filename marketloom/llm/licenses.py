"""Detect licence notices using a generalised suffix automaton over tokenized licence templates.

A single automaton accepts every contiguous word sequence in every template. Streaming a text
through it yields matching statistics: for each word, the longest template match ending there. Long
matches that appear in the same order in the text and a template are chained, so a notice is still
detected if a copyright holder's name is inserted or a few words change. No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from marketloom.llm.frames import text_bytes, with_struct_fields
from marketloom.llm.license_texts import MENTIONS, NOTICES
from marketloom.llm.words import Words, byte_table, runs, split_words

_WORD_BYTES = byte_table(rb"[^0-9A-Za-z\x80-\xFF]", lower=True)

_SPAN_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "label": pa.string(),
        "template": pa.int32(),
        "n_matched": pa.int64(),
        "coverage": pa.float64(),
        "verbatim": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "license_spans": pa.list_(_SPAN_TYPE)}
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = (*MENTIONS, *NOTICES),
    *,
    min_match: int = 3,
    max_gap: int = 12,
    min_coverage: float = 0.7,
    min_inexact_words: int = 16,
) -> DataFrame:
    """Scan each full ``text`` and add ``n_words`` and ``license_spans``, sorted by start position.

    ``templates`` are ``(label, text)`` pairs. Words are sequences of letters, digits and non-ASCII
    characters, with A-Z lowercased. Each span holds its zero-based ``first_word`` and
    ``last_word``, the ``label`` and index of its ``template``, the number and fraction of template
    words matched, and whether the match is ``verbatim``.

    All verbatim occurrences are reported, even if they overlap. For an inexact span, matches of at
    least ``min_match`` words, at most ``max_gap`` words apart, must cover ``min_coverage`` of the
    template and at least ``min_inexact_words`` words. It is dropped if an overlapping span matches
    more words; ties go to the earlier span.

    Null or empty text has no words and no spans. Each row's result depends only on its text.
    """
    scanner = _Scanner(templates, min_match, max_gap, min_coverage, min_inexact_words)

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        chunks = (split_words(chunk, _WORD_BYTES) for _, chunk in runs(texts))
        return pa.array(
            [row for words in chunks for row in scanner.scan(words)], _SCAN_RESULT_TYPE
        )

    return with_struct_fields(docs, scan(text_bytes()))


class Match(NamedTuple):
    """A maximal exact match: ``length`` matching words that cannot be extended at either end."""

    text_start: int
    template_start: int
    length: int


class SuffixAutomaton:
    """Minimal automaton that accepts every contiguous token subsequence of the ``sequences``."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._next: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        prefix_states, state = {}, 0
        for sequence_id, sequence in enumerate(sequences):
            for position, token in enumerate(sequence):
                state = prefix_states[sequence_id, position] = self._extend(
                    state, token
                )
            # Negative separator tokens never occur in text, so matches cannot span two sequences.
            state = self._extend(state, -1 - sequence_id)

        # For each state, the (sequence index, position) pairs at which its substrings end.
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._next]
        for end, state in prefix_states.items():
            while state > 0:
                self._ends[state].append(end)
                state = self._link[state]

    def matching_statistics(
        self, tokens: Iterable[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(position, state, length)`` for the longest match ending at each token.

        ``tokens`` holds ``(position, token)`` pairs. Matches never span a gap in the positions.
        """
        state, length, expected_position = 0, 0, 0
        for position, token in tokens:
            if position != expected_position:
                state, length = 0, 0
            while state and token not in self._next[state]:
                state = self._link[state]
                length = self._longest[state]
            if token in self._next[state]:
                state = self._next[state][token]
                length = length + 1
            expected_position = position + 1
            yield position, state, length

    def matches(
        self, tokens: Iterable[tuple[int, int]], min_length: int
    ) -> dict[int, list[Match]]:
        """Return each sequence's maximal matches of ``min_length`` or more tokens in text order."""
        match_lengths: dict[tuple[int, int, int], int] = {}
        for position, state, length in self.matching_statistics(tokens):
            # Follow suffix links to find shorter matches at other positions in the sequences.
            longest_by_end: dict[tuple[int, int], int] = {}
            while length >= min_length:
                for end in self._ends[state]:
                    longest_by_end.setdefault(end, length)
                state = self._link[state]
                length = self._longest[state]
            for (sequence_id, end), size in longest_by_end.items():
                match_lengths[sequence_id, position - size + 1, end - size + 1] = size
        matches_by_sequence = defaultdict(list)
        for (sequence_id, *starts), size in sorted(match_lengths.items()):
            matches_by_sequence[sequence_id].append(Match(*starts, size))
        return matches_by_sequence

    def _extend(self, last_state: int, token: int) -> int:
        new_state = self._add_state({}, 0, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self._next[state]:
            self._next[state][token] = new_state
            state = self._link[state]
        if state < 0:
            return new_state
        target = self._next[state][token]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            self._link[new_state] = target
            return new_state
        clone = self._add_state(dict(self._next[target]), self._link[target], length)
        while state >= 0 and self._next[state].get(token) == target:
            self._next[state][token] = clone
            state = self._link[state]
        self._link[target] = self._link[new_state] = clone
        return new_state

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._next.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._next) - 1


class _Span(NamedTuple):
    first_word: int
    last_word: int
    label: str
    template: int
    n_matched: int
    coverage: float
    verbatim: bool


class _Scanner:
    """Licence template matcher, compiled once and serialized to every task."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_match: int,
        max_gap: int,
        min_coverage: float,
        min_inexact_words: int,
    ):
        words = split_words([text.encode() for _, text in templates], _WORD_BYTES)
        self._labels = [label for label, _ in templates]
        self._sizes = np.diff(words.bounds).tolist()
        self._shortest = min([min_match, *self._sizes])
        if self._shortest < 1:
            raise ValueError("every template, and min_match, needs at least one word")
        self._vocabulary = words.vocabulary
        sequences = np.split(words.codes, words.bounds[1:-1])
        self._automaton = SuffixAutomaton([sequence.tolist() for sequence in sequences])
        self._min_match = min_match
        self._max_gap = max_gap
        self._enough = [
            max(min_coverage * size, min_inexact_words) for size in self._sizes
        ]

    def scan(self, words: Words) -> Iterator[tuple[int, list[_Span]]]:
        """Yield the word count and licence spans of each text."""
        template_codes = pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1)
        tokens = template_codes.to_numpy()[words.codes]
        positions = _find_long_run_positions(tokens >= 0, self._shortest)
        offsets = np.searchsorted(positions, words.bounds)
        for text_index, (start, end) in enumerate(zip(words.bounds, words.bounds[1:])):
            text_positions = positions[offsets[text_index] : offsets[text_index + 1]]
            token_stream = zip(
                (text_positions - start).tolist(), tokens[text_positions].tolist()
            )
            matches = self._automaton.matches(token_stream, self._shortest)
            spans = [span for item in matches.items() for span in self._spans(*item)]
            yield end - start, _resolve_overlapping_spans(spans)

    def _spans(self, template_id: int, matches: list[Match]) -> Iterator[_Span]:
        size = self._sizes[template_id]
        long_matches = [
            match for match in matches if match.length >= min(self._min_match, size)
        ]
        for first, (n_matched, last) in _chain_matches(
            long_matches, self._max_gap
        ).items():
            is_verbatim = first.length == size
            if is_verbatim or n_matched >= self._enough[template_id]:
                bounds = first.text_start, last.text_start + last.length - 1
                label = self._labels[template_id]
                yield _Span(
                    *bounds,
                    label,
                    template_id,
                    n_matched,
                    n_matched / size,
                    is_verbatim,
                )


def _chain_matches(
    matches: list[Match], max_gap: int
) -> dict[Match, tuple[int, Match]]:
    """Map each chain's first match to its highest matched template word count and last match."""
    best_chains: dict[Match, tuple[int, Match]] = {}
    active_chains: list[tuple[int, Match, Match]] = []
    for match in matches:
        active_chains = [
            (n_matched, first, last)
            for n_matched, first, last in active_chains
            if last.text_start + last.length + max_gap >= match.text_start
        ]
        candidates = [(match.length, match)]
        for n_matched, first, last in active_chains:
            step = min(
                match.text_start - last.text_start,
                match.template_start - last.template_start,
            )
            gain = min(match.length, step + match.length - last.length)
            if step > 0 and gain > 0:
                candidates.append((n_matched + gain, first))
        n_matched, first = max(candidates)
        active_chains.append((n_matched, first, match))
        if first not in best_chains or n_matched > best_chains[first][0]:
            best_chains[first] = n_matched, match
    return best_chains


def _resolve_overlapping_spans(spans: list[_Span]) -> list[_Span]:
    """Keep the verbatim spans and the span with the most matched words in each overlap group."""
    overlap_groups: list[list[_Span]] = []
    group_end = -1
    for span in sorted(spans):
        if span.first_word > group_end:
            overlap_groups.append([])
        overlap_groups[-1].append(span)
        group_end = max(group_end, span.last_word)
    resolved_spans = []
    for group in overlap_groups:
        best_span = max(group, key=lambda span: span.n_matched)
        resolved_spans += [span for span in group if span.verbatim or span is best_span]
    return resolved_spans


def _find_long_run_positions(mask: np.ndarray, min_length: int) -> np.ndarray:
    """Return the indices within runs of at least ``min_length`` consecutive true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    run_lengths = edges[1::2] - edges[::2]
    return np.flatnonzero(mask)[np.repeat(run_lengths >= min_length, run_lengths)]
