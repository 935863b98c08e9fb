"""Convert conversations to token ids and a loss mask for supervised fine-tuning.

The chat template, rendered as text::

    <s>[SYS]be brief[/SYS][INST]question[/INST][REPLY]answer</s>[ROLE]tool[SAYS]result[/ROLE]

The rendered string is never tokenized. Each text is encoded separately and the markers are inserted
as special token ids, which no text can produce. This prevents marker injection and tokens that span
turn boundaries. Marker strings inside texts are also escaped, to keep the decoded form
unambiguous.
"""

import base64
import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    length,
    lit,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from marketloom.functions.columns import alias_columns
from marketloom.llm.frames import (
    join_results,
    add_row_numbers,
    stored,
    with_struct_fields,
)
from marketloom.llm.words import sizes_to_offsets

BEGIN = "<s>"
TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# For any other role, the role name goes between the first two of these markers.
OTHER_MARKERS = ("[ROLE]", "[SAYS]", "[/ROLE]")
# Ordered by token id, starting after the highest id in the vocabulary.
MARKERS = (
    BEGIN,
    *(marker for pair in TURN_MARKERS.values() for marker in pair),
    *OTHER_MARKERS,
)

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NEEDS_ESCAPE = re.compile(rf"\\|(?={'|'.join(map(re.escape, MARKERS))}).")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
# Encode long texts in chunks, split at word boundaries where possible: the encoder's runtime and
# stack usage scale poorly with the length of a single word.
_CHUNK_PATTERN = re.compile(r".{1,20000}\Z|.{1,20000}(?= \S)|.{20000}", re.DOTALL)

_EXAMPLE_TYPE = pa.struct(
    {"input_ids": pa.list_(pa.int32()), "loss_mask": pa.list_(pa.bool_())}
)
_TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})
_DECODED_TYPE = pa.struct(
    {"turns": pa.list_(_TURN_TYPE), "loss_text": pa.string(), "rendered": pa.string()}
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DIGESTS_PER_BATCH = 10_000


def escape(text: str) -> str:
    """Double each backslash and insert one after the first character of each marker string."""
    return _NEEDS_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(r"\1", text)


def format_conversations(
    turns: DataFrame,
    ranks_path: str,
    *,
    learn_to_stop: bool = False,
    max_turns: int = 1024,
) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows to ``conv_id, part, input_ids, loss_mask`` rows.

    ``ranks_path`` is a tiktoken rank file. The loss mask selects only assistant text, plus its
    closing marker if ``learn_to_stop`` is set. A conversation of up to ``max_turns`` turns becomes
    one row with ``part`` 0 and ``is_whole`` set. Longer conversations are split into multiple
    parts, so no row or task has to hold one in full.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are
    kept as separate turns. A null role or text is treated as an empty string. Rows with a null
    ``conv_id`` form one conversation. Other columns are dropped, and empty input produces no
    examples.
    """
    encoding = _broadcast_encoding(turns, ranks_path)

    @arrow_udf(from_arrow_type(_EXAMPLE_TYPE))
    def encode_conversations(parts: pa.Array, conversations: pa.Array) -> pa.Array:
        examples = [
            _build_example(
                encoding.value, conversation.as_py(), part == 0, learn_to_stop
            )
            for part, conversation in zip(parts.to_pylist(), conversations)
        ]
        return pa.array(examples, _EXAMPLE_TYPE)

    def build_examples(parts: DataFrame, is_whole: bool) -> DataFrame:
        return (
            parts.groupBy("conv_id", "part")
            .agg(sort_array(collect_list("turn")).alias("turns"))
            .select(
                "conv_id",
                "part",
                encode_conversations("part", "turns").alias("example"),
            )
            .select("conv_id", "part", "example.*", lit(is_whole).alias("is_whole"))
        )

    normalized = turns.select(
        col("conv_id").cast("long"),
        struct(
            col("turn").isNull().alias("is_unnumbered"),
            "turn",
            *(
                coalesce(make_valid_utf8(name), lit("")).alias(name)
                for name in _TURN_TYPE.names
            ),
        ).alias("turn"),
    )
    short_convs, long_convs = _split_conversations(normalized, max_turns)
    return build_examples(short_convs, is_whole=True).union(
        build_examples(long_convs, is_whole=False)
    )


def decode_examples(examples: DataFrame, ranks_path: str) -> DataFrame:
    """Decode token ids, adding ``turns``, the unescaped ``loss_text`` and the ``rendered`` text."""
    encoding = _broadcast_encoding(examples, ranks_path)

    @arrow_udf(from_arrow_type(_DECODED_TYPE))
    def decode(input_ids: pa.Array, loss_masks: pa.Array) -> pa.Array:
        decoded = [
            _decode(encoding.value, np.asarray(ids.values), np.asarray(mask.values))
            for ids, mask in zip(input_ids, loss_masks)
        ]
        return pa.array(decoded, _DECODED_TYPE)

    return with_struct_fields(examples, decode("input_ids", "loss_mask"))


def conversation_digests(decoded: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests to validate each decoded conversation against its source.

    ``turns_sha256`` hashes role, newline, text, newline for each turn; ``loss_sha256`` hashes the
    text selected by the loss mask. Single-row conversations are hashed without a shuffle. Hashing
    is order-dependent, so the parts of a longer conversation stream through one task in batches.
    """
    newline = lit("\n")
    lines = transform("turns", lambda t: concat(t["role"], newline, t["text"], newline))
    sizes = {
        "n_turns": size("turns"),
        "loss_chars": length("loss_text"),
        "formatted_chars": length("rendered"),
        "n_tokens": size("input_ids"),
    }
    hash_inputs = {
        "turns_sha256": array_join(lines, ""),
        "loss_sha256": col("loss_text"),
    }
    size_columns = list(sizes)
    hash_columns = list(hash_inputs)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        all_parts = (part for batch in batches for part in batch.to_pylist())
        for conv_id, parts in groupby(all_parts, itemgetter("conv_id")):
            totals, hashers = dict.fromkeys(size_columns, 0), {
                name: hashlib.sha256() for name in hash_columns
            }
            for part in parts:
                for name in size_columns:
                    totals[name] += part[name]
                for name in hash_columns:
                    hashers[name].update(part[name].encode())
            hex_digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
            buffer.append({"conv_id": conv_id, **totals, **hex_digests})
            if len(buffer) == _DIGESTS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, _DIGEST_SCHEMA)
                buffer = []
        yield pa.RecordBatch.from_pylist(buffer, _DIGEST_SCHEMA)

    hash_exprs = {name: sha2(content, 256) for name, content in hash_inputs.items()}
    single_part_digests = decoded.filter("is_whole").select(
        "conv_id", *alias_columns(**sizes, **hash_exprs)
    )
    return (
        decoded.filter(~col("is_whole"))
        .select("conv_id", "part", *alias_columns(**sizes, **hash_inputs))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(hash_partition, from_arrow_schema(_DIGEST_SCHEMA))
        .unionByName(single_part_digests)
    )


def _split_conversations(
    turns: DataFrame, max_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Return the turns of short and long conversations separately, each with a ``part`` column.

    Only the turns of long conversations get row numbers, which requires a distributed sort.
    """
    join_key = {"conv_id": col("conv_id")}
    length_flags = turns.groupBy("conv_id").agg(
        (count("*") > max_turns).alias("is_long")
    )
    long_conv_ids = stored(length_flags.filter("is_long"))
    first_part = lit(0).cast("long").alias("part")
    if long_conv_ids.isEmpty():
        short_convs = turns.select("conv_id", first_part, "turn")
        return short_convs, short_convs.limit(0)

    flagged = join_results(turns, long_conv_ids, join_key, {"is_long": lit(False)})
    numbered, _ = add_row_numbers(
        flagged.filter("is_long"), ["conv_id", "turn"], "number"
    )
    starts = stored(numbered.groupBy("conv_id").agg(F.min("number").alias("start")))
    part = expr(f"(number - start) DIV {max_turns}").alias("part")
    short_convs = flagged.filter(~col("is_long")).select("conv_id", first_part, "turn")
    return short_convs, join_results(numbered, starts, join_key).select(
        "conv_id", part, "turn"
    )


def _broadcast_encoding(df: DataFrame, ranks_path: str) -> Broadcast:
    entries = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    special_tokens = {
        marker: id_ for id_, marker in enumerate(MARKERS, max(ranks.values()) + 1)
    }
    encoding = tiktoken.Encoding(
        "chat",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    return df.sparkSession.sparkContext.broadcast(encoding)


def _build_example(
    encoding: tiktoken.Encoding,
    turns: Sequence[dict],
    add_bos: bool,
    learn_to_stop: bool,
) -> tuple[np.ndarray, np.ndarray]:
    def encode_marker(marker: str) -> list[int]:
        return [encoding.encode_single_token(marker)]

    def encode_text(text: str) -> list[int]:
        chunks = _CHUNK_PATTERN.findall(escape(text))
        return [id_ for chunk in chunks for id_ in encoding.encode_ordinary(chunk)]

    segments = [(encode_marker(BEGIN), False)] if add_bos else []
    for turn in turns:
        role = turn["role"]
        *header, start_marker, end_marker = TURN_MARKERS.get(role, OTHER_MARKERS)
        if header:
            segments += [(encode_marker(*header), False), (encode_text(role), False)]
        is_assistant = role == "assistant"
        segments += [
            (encode_marker(start_marker), False),
            (encode_text(turn["text"]), is_assistant),
            (encode_marker(end_marker), is_assistant and learn_to_stop),
        ]

    segment_tokens, is_target = zip(*segments)
    offsets = sizes_to_offsets([len(ids) for ids in segment_tokens])
    target_indices = np.flatnonzero(is_target)
    # Build the mask as a prefix sum: +1 where a target segment starts and -1 where it ends.
    deltas = np.zeros(offsets[-1] + 1, np.int32)
    np.add.at(deltas, offsets[target_indices], 1)
    np.add.at(deltas, offsets[target_indices + 1], -1)
    input_ids = np.array([id_ for ids in segment_tokens for id_ in ids], np.int32)
    return input_ids, np.cumsum(deltas[:-1]) > 0


def _decode(
    encoding: tiktoken.Encoding, ids: np.ndarray, mask: np.ndarray
) -> tuple[list[tuple[str, str]], str, str]:
    first_special_id = encoding.encode_single_token(MARKERS[0])
    role_by_marker = {
        start_marker: role for role, (start_marker, _) in TURN_MARKERS.items()
    }
    role_marker, content_marker, _ = OTHER_MARKERS
    marker_positions = np.flatnonzero(ids >= first_special_id).tolist()
    turns = []
    for start, end in zip(marker_positions, [*marker_positions[1:], len(ids)]):
        marker = MARKERS[ids[start] - first_special_id]
        text = unescape(encoding.decode(ids[start + 1 : end].tolist()))
        if marker == role_marker:
            role_by_marker[content_marker] = text
        elif marker in role_by_marker:
            turns.append((role_by_marker[marker], text))
    loss_text = unescape(encoding.decode(ids[mask & (ids < first_special_id)].tolist()))
    return turns, loss_text, encoding.decode(ids.tolist())
