import heapq
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketloom.llm import queries
from marketloom.llm.packing import (
    build_sequences,
    chunk_documents,
    partition_karmarkar_karp,
    pack_windows,
    pack_pieces,
    consolidate_windows,
)
from marketloom.llm.token_ids import TOKEN_ID_DTYPE
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, data_folder, collect_rows


def reference_token_ids(texts, tokenizer_name=queries.PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def tokenize_into_pieces(docs, tokenizer_name=queries.PACKING_TOKENIZER, **options):
    by_word = tokenizer_name == queries.PACKING_TOKENIZER
    return chunk_documents(
        docs,
        queries.resolve_tokenizer_path(tokenizer_name),
        end_id=1,
        by_word=by_word,
        **options,
    )


def validated_sequence_lengths(rows, capacity):
    """Return each sequence's length, asserting that its pieces are contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def reference_karmarkar_karp(lengths, n_bins):
    heap = [(-length, [length] + [0] * (n_bins - 1)) for length in lengths]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, first), (_, second) = heapq.heappop(heap), heapq.heappop(heap)
        merged = sorted(map(sum, zip(first, second[::-1])), reverse=True)
        heapq.heappush(heap, (merged[-1] - merged[0], merged))
    return sorted(load for load in heap[0][1] if load)


@pytest.mark.parametrize("count", [1, 2, 3, 7, 40, 90])
def test_karmarkar_karp_matches_reference(count):
    lengths = random.Random(count).sample(range(1, 10**9), 80)
    assert sorted(load for load, _ in partition_karmarkar_karp(lengths, count)) == (
        reference_karmarkar_karp(lengths, count)
    )


@given(st.lists(st.integers(1, 50), max_size=60))
@settings(deadline=None, database=None)
def test_pack_windows_assigns_each_piece_once_within_capacity(lengths):
    windows = pack_windows(lengths, 50)
    assert sorted(index for window in windows for index in window) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[index] for index in window) <= 50 for window in windows)


def test_window_count_increases_only_when_needed():
    assert len(pack_windows([6, 5, 5, 4], 10)) == 2
    assert len(pack_windows([4, 4, 4, 4, 4], 10)) == 3
    with pytest.raises(ValueError):
        pack_windows([11], 10)


@given(st.lists(st.integers(1, 50), max_size=60), st.sampled_from([0.5, 0.9, 1.0]))
@settings(deadline=None, database=None)
def test_consolidation_assigns_each_token_once_and_meets_min_fill(lengths, min_fill):
    windows = consolidate_windows(pack_windows(lengths, 50), lengths, 50, min_fill)
    window_tokens = [
        [(piece, start + n) for piece, start, length in window for n in range(length)]
        for window in windows
    ]
    all_tokens = [
        (piece, n) for piece, length in enumerate(lengths) for n in range(length)
    ]
    assert sorted(token for window in window_tokens for token in window) == all_tokens
    assert all(0 < len(window) <= 50 for window in window_tokens)
    assert len(windows) <= max(
        math.ceil(len(all_tokens) / 50), len(all_tokens) / 50 / min_fill
    )


def test_consolidation_does_not_split_pieces_when_min_fill_is_met():
    assert consolidate_windows([[0, 1], [2]], [6, 4, 9], 10, 0.9) == [
        [(0, 0, 6), (1, 0, 4)],
        [(2, 0, 9)],
    ]


def test_documents_just_over_half_capacity_are_split_to_reduce_padding(spark):
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices(["one", "two", "red", "sea"], k=1100)) for _ in range(200)
    ]
    rows = (
        queries.pack_documents(documents(spark, texts))
        .orderBy("doc_id", "start")
        .collect()
    )
    reconstructed = defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()
        assert row[1:5] == (
            len(reconstructed[row.doc_id]),
            len(ids),
            zlib.crc32(row.ids),
            1101,
        )
        reconstructed[row.doc_id] += ids
    assert list(reconstructed.values()) == reference_token_ids(texts)
    assert np.mean(validated_sequence_lengths(rows, 2048)) >= queries.MIN_FILL * 2048
    assert sum(row.length == 1101 for row in rows) > len(texts) / 2


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_on_edge_case_texts(spark, name):
    # Synthetic, deliberately garbled text.
    parts = [
        *" \n\t\v\x00\x1c\x85\xa0\u3000.,!'<|>",
        "it",
        "'S",
        "'ll",
        "J",
        "\u030c",
        "\u0338",
    ]
    parts += [
        "ΟΔΟΣ",
        "İ",
        "É",
        "ß",
        "漢字",
        "📦",
        "42",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "Word ",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    texts += [None, "", " ", "a" * 20_000, "\u0958a b"]
    actual = (
        tokenize_into_pieces(documents(spark, texts), name, capacity=10**6)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist() for row in actual
    ] == reference_token_ids(texts, name)


def test_documents_round_trip_through_sequences(unmerged):
    texts = [None, "", "one two three " * 4000, *("word " * n for n in range(60))]
    pieces = tokenize_into_pieces(documents(unmerged, texts), capacity=64)
    packed = pack_pieces(pieces, capacity=64, pool_size=50)
    sequences = {
        row.sequence_id: row
        for row in build_sequences(packed, pad_id=7, capacity=64).collect()
    }
    reconstructed = defaultdict(list)
    for piece in packed.orderBy("doc_id", "start").collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, TOKEN_ID_DTYPE)
        reconstructed[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert list(reconstructed.values()) == reference_token_ids(texts)
    for row in sequences.values():
        padding = np.frombuffer(row.ids, TOKEN_ID_DTYPE)[row.n_tokens :]
        assert padding.tolist() == [7] * (64 - row.n_tokens)


def test_packing_is_independent_of_partitioning(spark, unmerged):
    def run_packing(session, n_partitions):
        pieces = session.range(500).selectExpr(
            "id AS doc_id", "id * 37 % 100 + 1 AS length"
        )
        return collect_rows(
            pack_pieces(pieces.repartition(n_partitions), capacity=100, pool_size=64)
        )

    assert_same_rows(run_packing(spark, 1), run_packing(unmerged, 7))


def test_duplicate_rows_with_null_ids_are_packed_without_pool_skew(spark):
    docs = with_clashing_columns(
        documents(spark, [(None, "the same")] * 2000), "length", "ids"
    )
    pieces = with_clashing_columns(tokenize_into_pieces(docs), "offset", "_pool")
    rows = pack_pieces(pieces, pool_size=100).collect()
    assert sum(validated_sequence_lengths(rows, 2048)) == 3 * 2000
    assert max(Counter(row.sequence_id for row in rows).values()) < 200
    assert_clashing_columns_preserved(rows)


def test_empty_input(spark):
    assert pack_pieces(queries.tokenize_and_chunk(documents(spark, []))).collect() == []


def test_sample_pieces_are_packed_unsplit_with_low_padding(spark):
    docs = queries.read_table(spark, data_folder("sf0.01"), "documents")
    doc_ids, texts, *_ = zip(*collect_rows(docs))
    expected = [
        (doc_id, start, len(piece), len(ids), zlib.crc32(np.array(piece, "<u4")))
        for doc_id, ids in zip(doc_ids, reference_token_ids(texts))
        for start in range(0, len(ids), 2048)
        for piece in [ids[start : start + 2048]]
    ]
    rows = pack_pieces(queries.tokenize_and_chunk(docs)).collect()
    assert_same_rows([(*row[:4], zlib.crc32(row.ids)) for row in rows], expected)
    assert np.mean(validated_sequence_lengths(rows, 2048)) > 0.97 * 2048


def test_report_covers_every_token_in_sample_data(spark):
    folder = data_folder("sf0.01")
    doc_ids, texts, *_ = zip(
        *collect_rows(queries.read_table(spark, folder, "documents"))
    )
    tokens_by_doc = dict(zip(doc_ids, reference_token_ids(texts)))
    packed_counts = Counter()
    rows = sorted(queries.packed_documents(spark, folder).collect())
    for doc_id, start, length, checksum, doc_tokens, *_ in rows:
        assert (start, doc_tokens) == (
            packed_counts[doc_id],
            len(tokens_by_doc[doc_id]),
        )
        assert checksum == zlib.crc32(
            np.array(tokens_by_doc[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert np.mean(validated_sequence_lengths(rows, 2048)) >= 0.98 * 2048
    assert sum(row.start % 2048 > 0 for row in rows) < 0.05 * len(rows)
