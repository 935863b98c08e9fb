"""Vectorized word splitting for a task's texts.

Each batch of texts is dictionary-encoded as a vocabulary plus one integer per word, so Python
only handles the distinct words.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are processed in batches of about this size to bound a task's working memory.
RUN_BYTES = 2 << 20

_SPACE = ord(" ")
# 2**64 divided by the golden ratio, a common odd multiplier for mixing hashes.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def byte_table(separator: bytes, *, lower: bool = False) -> bytes:
    """Build a translation table mapping ``separator`` matches to spaces; ``lower`` folds A-Z."""
    table = re.sub(separator, b" ", bytes(range(256)))
    return table.lower() if lower else table


WHITE_SPACE = byte_table(rb"[\x09-\x0D]")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, concatenated in order."""

    vocabulary: pa.Array
    """The distinct words."""
    codes: np.ndarray
    """Each word's index in the vocabulary."""
    bounds: np.ndarray
    """Word offsets: text ``i`` spans ``bounds[i]`` up to ``bounds[i + 1]``."""
    extents: np.ndarray
    """Each word's ``[start, end)`` byte offsets in the texts joined by single spaces."""
    text_starts: np.ndarray
    """Each text's starting byte offset in the joined texts."""

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_each(self.vocabulary)[self.codes]


def split_words(texts: Sequence[bytes], table: bytes = WHITE_SPACE) -> Words:
    """Split ``texts`` into words, using a translation table from :func:`byte_table`."""
    data = b" ".join(texts).translate(table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    offsets = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    words_and_gaps = binary_array(data, np.append(offsets, len(data)))
    words = words_and_gaps.take(np.arange(0, len(offsets), 2)).dictionary_encode()
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
    bounds = (np.searchsorted(offsets, text_starts) + 1) // 2
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        bounds,
        offsets.reshape(-1, 2),
        text_starts[:-1],
    )


def runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(start index, batch)`` for batches of whole texts of about :data:`RUN_BYTES`."""
    batch_ids = sizes_to_offsets(pc.binary_length(texts))[:-1] // RUN_BYTES
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield start, to_objects(texts[start:end])
        # Release the batch's freed memory, or Arrow's pool retains it even on an idle worker.
        pa.default_memory_pool().release_unused()


def hash_each(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value's bytes."""
    raw = to_objects(values.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each complete sliding window of ``length`` consecutive hashes."""
    count = max(len(hashes) - length + 1, 0)
    windows = np.full(count, length, np.uint64)
    for shift in range(length):
        windows *= _GOLDEN_GAMMA
        windows += hashes[shift : shift + count]
    return splitmix64_finalize(windows)


def hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``[start, end)`` span of ``hashes``, using prefix sums for O(1) time per span."""
    powers = np.cumprod(np.full(len(hashes), _GOLDEN_GAMMA))
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(splitmix64_finalize(hashes) * powers)]
    )
    # Scale every span to the same power, then divide it out to make the hash position-independent.
    mod_inverse = np.uint64(pow(int(_GOLDEN_GAMMA), -len(hashes), 1 << 64))
    spans = (
        (prefix_sums[ends] - prefix_sums[starts]) * powers[::-1][starts] * mod_inverse
    )
    return splitmix64_finalize(spans + (ends - starts).astype(np.uint64))


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def seeded_keys(seed: int, count: int) -> np.ndarray:
    """Generate ``count`` random 64-bit keys, reproducible across platforms and library versions."""
    state = splitmix64_finalize(np.array([seed % 2**64], np.uint64))
    return splitmix64_finalize(
        state + np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_GAMMA
    )


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within(offsets: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given the segment ``offsets``."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array over ``data``, split at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_objects(values: pa.Array) -> np.ndarray:
    """Convert Arrow strings or binaries to Python objects; many times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)
