"""Pack tokenised documents into training sequences using Karmarkar-Karp differencing.

:func:`chunk_documents` tokenises documents and splits only those longer than a sequence.
:func:`pack_pieces` assigns each chunk a sequence and offset, splitting further only where whole
chunks pack poorly. :func:`build_sequences` concatenates and pads the token ids. Token ids are
serialised as little-endian unsigned 32-bit integers.
"""

import heapq
import math
import os
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from marketloom.llm.frames import row_hash, stored, text_bytes
from marketloom.llm.token_ids import TOKEN_ID_DTYPE, encode_by_word, encode_whole
from marketloom.llm.words import binary_array, positions_within, sizes_to_offsets

_NEARLY_FULL_RATIO = 0.98
# Number of low bits of a sequence id that hold the window index; the high bits hold the pool id.
_WINDOW_BITS = 24


class PieceSlice(NamedTuple):
    """A slice of ``length`` tokens from the chunk at index ``piece``, starting at ``skipped``."""

    piece: int
    skipped: int
    length: int


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 2048,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise documents and return one row per chunk: ``doc_id, start, length, doc_tokens, ids``.

    Each ``text`` is tokenised in full, terminated with ``end_id`` and split every ``capacity``
    tokens. A null or empty text yields only ``end_id``. Every row is a separate document, even if
    it is a duplicate or its ``doc_id`` is null. Other columns are dropped.

    ``by_word`` selects :func:`~marketloom.llm.token_ids.encode_by_word`, which requires a
    compatible tokenizer.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if by_word and not getattr(tokenizer.model, "end_of_word_suffix", None):
        raise ValueError("by_word needs a tokenizer that marks the ends of words")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    encode = encode_by_word if by_word else encode_whole
    end_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in batches:
            for offset, encoded in encode(broadcast_tokenizer.value, batch["text"]):
                documents = [ids + end_bytes for ids in encoded]
                yield _build_piece_batch(
                    batch["doc_id"].slice(offset), documents, capacity
                )

    text = text_bytes(make_valid_utf8("text"))
    texts = docs.select(col("doc_id").cast("long"), text.alias("text"))
    return texts.mapInArrow(
        chunk_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(
    chunks: DataFrame,
    *,
    capacity: int = 2048,
    pool_size: int = 4096,
    min_fill: float = 0.0,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Chunks are hash-partitioned into pools of about ``pool_size`` rows, and :func:`pack_windows`
    packs each pool into balanced windows. Offsets are contiguous from 0; sequence ids are not.
    The result depends only on row contents, unless a row has enough duplicates to skew a pool:
    those are salted by input position. A null or out-of-range length raises an error.

    Some lengths pack poorly: chunks just over half the capacity each need their own sequence.
    Given rows from :func:`chunk_documents` and a ``min_fill``, :func:`consolidate_windows` splits
    some chunks in pools whose mean fill ratio is below it. Each slice gets its own
    ``start, length, ids``.
    """
    if not 0 <= min_fill <= 1:
        raise ValueError("min_fill must lie between 0 and 1")
    chunks = chunks.drop("sequence_id", "offset")
    hashed = stored(
        chunks.select(
            struct("*").alias("piece"),
            row_hash(chunks).alias("digest"),
            monotonically_increasing_id().alias("ticket"),
        ),
        # Token ids compress well with entropy coding, which the default codec lacks.
        compression="zstd",
    )
    skew_flags = hashed.groupBy("digest").agg(
        (F.count("*") > pool_size // 4).alias("crowded")
    )
    n_pools = max(math.ceil(hashed.count() / pool_size), 1)
    salt = when(col("crowded"), col("ticket"))
    pooled = hashed.join(stored(skew_flags.filter("crowded")), "digest", "left").select(
        "piece", "digest", pmod(xxhash64("digest", salt), n_pools).alias("pool")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        rows = pool.sort_by("digest")["piece"]
        lengths = pc.struct_field(rows, "length").fill_null(0).to_pylist()
        windows = consolidate_windows(
            pack_windows(lengths, capacity), lengths, capacity, min_fill
        )
        indices, slice_starts, slice_lengths = np.array(
            [part for window in windows for part in window]
        ).T
        sizes = [len(window) for window in windows]
        offsets = sizes_to_offsets(slice_lengths)[:-1]
        base_sequence_id = pool["pool"][0].as_py() << _WINDOW_BITS
        return pa.table(
            {
                "piece": rows.take(indices),
                "skipped": slice_starts,
                "taken": slice_lengths,
                "sequence_id": np.repeat(
                    base_sequence_id + np.arange(len(windows)), sizes
                ),
                "offset": offsets
                - np.repeat(offsets[sizes_to_offsets(sizes)[:-1]], sizes),
            }
        )

    added_fields = "skipped long, taken long, sequence_id long, offset long"
    schema = f"{pooled.select('piece').schema.toDDL()}, {added_fields}"
    packed = pooled.groupBy("pool").applyInArrow(pack_pool, schema)
    if min_fill:
        packed = packed.withColumn(
            "piece", _slice_piece(*map(col, ("piece", "skipped", "taken")))
        )
    return packed.select("piece.*", "sequence_id", "offset")


def build_sequences(
    packed: DataFrame, *, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence: ``sequence_id, n_tokens, ids, doc_ids, offsets``.

    ``ids`` is padded to ``capacity``. ``offsets`` marks the boundaries attention must not cross.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    padding = lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes())
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            rpad(ids, capacity * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack ``lengths`` into balanced windows of at most ``capacity``, as lists of indices.

    Starts from a lower bound on the window count. Whenever windows overflow, the count grows by
    enough to hold the excess. Nearly full windows are kept as they are, and the chunks of all
    other windows are partitioned again.
    """
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    packed, pending, n_extra = [], list(range(len(lengths))), 0
    while pending:
        sizes = [lengths[index] for index in pending]
        n_over_half = sum(2 * size > capacity for size in sizes)
        windows = partition_karmarkar_karp(
            sizes, max(math.ceil(sum(sizes) / capacity), n_over_half) + n_extra
        )
        overflow = sum(load - capacity for load, _ in windows if load > capacity)
        n_extra += math.ceil(overflow / capacity)
        indices, pending = pending, []
        for load, members in windows:
            window = [indices[member] for member in members]
            if not overflow or _NEARLY_FULL_RATIO * capacity <= load <= capacity:
                packed.append(window)
            else:
                pending += window
    return packed


def consolidate_windows(
    windows: Sequence[Sequence[int]],
    lengths: Sequence[int],
    capacity: int,
    min_fill: float,
) -> list[list[PieceSlice]]:
    """Consolidate windows until their mean fill reaches ``min_fill`` or their count is minimal.

    Takes the output of :func:`pack_windows` and removes as few windows as needed, emptiest first.
    Their chunks are split to fit the free space in the other windows, largest gap first, to limit
    the number of splits.
    """

    def count_tokens(window: Sequence[PieceSlice]) -> int:
        return sum(part.length for part in window)

    packed = [
        [PieceSlice(index, 0, lengths[index]) for index in window] for window in windows
    ]
    n_full = sum(lengths) / capacity
    if n_full >= min_fill * len(windows):
        return packed

    n_windows = max(math.ceil(n_full), math.floor(n_full / min_fill))
    packed.sort(key=count_tokens, reverse=True)
    retained = packed[:n_windows]
    pending = [part for window in packed[n_windows:] for part in window]
    for window in reversed(retained):
        free_space = capacity - count_tokens(window)
        while free_space and pending:
            chunk_index, start, length = pending.pop()
            slice_length = min(length, free_space)
            window.append(PieceSlice(chunk_index, start, slice_length))
            if slice_length < length:
                pending.append(
                    PieceSlice(chunk_index, start + slice_length, length - slice_length)
                )
            free_space -= slice_length
    return retained


def partition_karmarkar_karp(
    lengths: Sequence[int], n_windows: int
) -> list[tuple[int, list[int]]]:
    """Partition ``lengths`` into up to ``n_windows`` windows, each a ``(load, indices)`` pair.

    Uses multiway Karmarkar-Karp. Each length starts as its own partial partition. The two with the
    greatest imbalance are merged, pairing the fullest windows of one with the emptiest of the
    other, until one remains. A partial partition is a heap of its non-empty windows, so the cost
    of a merge scales with its smaller side.
    """
    partitions = [
        (-length, index, [(length, [index])]) for index, length in enumerate(lengths)
    ]
    max_loads = list(lengths)
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, partition_id, larger = heapq.heappop(partitions)
        _, other_id, smaller = heapq.heappop(partitions)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        smaller.sort(reverse=True)
        for i in range(n_windows - len(larger), len(smaller)):
            load, members = heapq.heappop(larger)
            smaller[i] = (smaller[i][0] + load, smaller[i][1] + members)
        for window in smaller:
            heapq.heappush(larger, window)
        max_loads[partition_id] = max(
            max_loads[partition_id], max_loads[other_id], max(smaller)[0]
        )
        min_load = larger[0][0] if len(larger) == n_windows else 0
        heapq.heappush(
            partitions, (min_load - max_loads[partition_id], partition_id, larger)
        )
    return partitions[0][2] if partitions else []


def _slice_piece(chunk: Column, offset: Column, length: Column) -> Column:
    byte_offset, n_bytes = (
        (count * TOKEN_ID_DTYPE.itemsize).cast("int") for count in (offset, length)
    )
    return (
        chunk.withField("start", chunk["start"] + offset)
        .withField("length", length)
        .withField("ids", chunk["ids"].substr(byte_offset + 1, n_bytes))
    )


def _build_piece_batch(
    doc_ids: pa.Array, documents: Sequence[bytes], capacity: int
) -> pa.RecordBatch:
    doc_tokens = np.array(
        [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in documents], np.int64
    )
    n_chunks = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(documents)), n_chunks)
    start = positions_within(sizes_to_offsets(n_chunks)) * capacity
    length = np.minimum(doc_tokens[doc_indices] - start, capacity)
    ids = binary_array(
        b"".join(documents), sizes_to_offsets(length) * TOKEN_ID_DTYPE.itemsize
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": ids.cast(pa.binary()),
        }
    )
