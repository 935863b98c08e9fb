"""Encoding of a task's texts as token ids, serialized as little-endian unsigned 32-bit integers."""

import string
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marketloom.llm.words import (
    binary_array,
    sizes_to_offsets,
    runs,
    split_words,
    to_objects,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Latin, Greek and Cyrillic letters that lowercase to a single character (excludes İ).
_PLAIN_LETTERS = "^[A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-ҁ]+$"
_EMPTY_BINARY = pa.scalar(b"", pa.large_binary())
# The tokenizer is fastest on short lists of words.
_WORDS_PER_CALL = 500
# More batches per vocabulary would deduplicate more words, but use more memory.
_RUNS_PER_VOCABULARY = 9


def encode_whole(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[int, Sequence[bytes]]]:
    """Encode texts in batches, yielding each batch's start index and the token ids per text."""
    for start, batch in runs(texts):
        yield start, [
            _encode_text(tokenizer, text.decode()).tobytes() for text in batch
        ]


def encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[int, Sequence[bytes]]]:
    """Produce the same output as :func:`encode_whole` faster, by encoding only distinct words.

    Requires a CLIP-style tokenizer that folds case, drops whitespace, splits letters from
    punctuation and marks the end of each word.
    """
    split = ((start, split_words(batch)) for start, batch in runs(texts))
    batches = (
        (start, words.vocabulary, words.codes, words.bounds) for start, words in split
    )
    while batch_group := list(islice(batches, _RUNS_PER_VOCABULARY)):
        vocabularies = [vocabulary for _, vocabulary, *_ in batch_group]
        merged_vocab = pa.concat_arrays(vocabularies).dictionary_encode()
        ids = _encode_words(tokenizer, merged_vocab.dictionary)
        indices = merged_vocab.indices
        for start, vocabulary, codes, bounds in batch_group:
            batch_ids = ids.take(indices[: len(vocabulary)])
            indices = indices[len(vocabulary) :]
            yield start, to_objects(_concat_parts(batch_ids.take(codes), bounds))


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return token ids per word, encoding alphabetic stems and trailing punctuation separately."""
    word_strings = words.cast(pa.string())
    stems = pc.ascii_rtrim(word_strings, string.punctuation)
    is_alpha = pc.match_substring_regex(stems, _PLAIN_LETTERS)
    alpha_stems = pc.if_else(is_alpha, pc.ascii_lower(stems), None).dictionary_encode()
    # Split each word's bytes after its alphabetic stem, if any; odd-indexed parts are the suffixes.
    offsets = np.repeat(sizes_to_offsets(pc.binary_length(words)), 2)[:-1]
    offsets[1::2] += np.where(is_alpha, pc.binary_length(stems), 0)
    suffixes = binary_array(
        _concat_parts(words, [0, len(words)])[0].as_buffer(), offsets
    )
    suffixes = suffixes.take(np.arange(1, len(suffixes), 2)).dictionary_encode()

    suffix_ids = [
        _encode_text(tokenizer, suffix.decode()).tobytes()
        for suffix in to_objects(suffixes.dictionary)
    ]
    return pc.binary_join_element_wise(
        _encode_letters(tokenizer, to_objects(alpha_stems.dictionary)).take(
            alpha_stems.indices
        ),
        pa.array(suffix_ids, pa.large_binary()).take(suffixes.indices),
        _EMPTY_BINARY,
        null_handling="replace",
    )


def _encode_letters(tokenizer: Tokenizer, words: Sequence[str]) -> pa.Array:
    """Encode alphabetic words in batches, then split the ids after each end-of-word token."""
    batches = (
        words[i : i + _WORDS_PER_CALL]
        for i in range(0, len(words) + 1, _WORDS_PER_CALL)
    )
    ids = np.concatenate(
        [_encode_text(tokenizer, " ".join(batch)) for batch in batches]
    )
    suffix = tokenizer.model.end_of_word_suffix
    word_end_ids = [
        id_ for id_ in np.unique(ids) if tokenizer.id_to_token(id_).endswith(suffix)
    ]
    ends = np.flatnonzero(np.isin(ids, word_end_ids)) + 1
    if len(ends) != len(words):
        raise ValueError(
            "by_word needs a tokenizer that takes a run of letters as one word"
        )
    return binary_array(ids, np.append(0, ends) * TOKEN_ID_DTYPE.itemsize)


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, TOKEN_ID_DTYPE)


def _concat_parts(parts: pa.Array, offsets: Sequence[int]) -> pa.Array:
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, parts), _EMPTY_BINARY)
