import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.llm import words
from marketloom.llm.words import runs, split_words

TEXTS = st.lists(st.text(" \t\n\v\f\r\x00\x1c\xa0abé📦").map(str.encode), max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_and_byte_offsets_match_builtin_split(texts):
    actual = split_words(texts)
    decoded_words = actual.vocabulary.take(actual.codes).to_pylist()
    for n, text in enumerate(texts):
        word_slice = slice(actual.bounds[n], actual.bounds[n + 1])
        spans = actual.extents[word_slice] - actual.text_starts[n]
        assert (
            decoded_words[word_slice]
            == [text[start:end] for start, end in spans]
            == text.split()
        )


def test_batching_does_not_split_texts(monkeypatch):
    monkeypatch.setattr(words, "RUN_BYTES", 4)
    texts = [b"", b"abc", b"d", b"much longer", b"", b"e"]
    actual = [(start, list(batch)) for start, batch in runs(pa.array(texts))]
    assert actual == [(0, texts[:3]), (3, texts[3:4]), (4, texts[4:])]
    assert not list(runs(pa.array([], pa.binary())))
