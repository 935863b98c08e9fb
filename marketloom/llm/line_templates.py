"""Remove boilerplate lines using template mining, as in log parsing.

A fixed-depth tree routes each line by its token count and then by its leading tokens. Within a
leaf, shared fields become the template's constants and the rest become variables. For example,
"Posted by Ann on 3 May" and "Posted by Bob on 17 May" both map to "Posted by <*> on <*> May". Lines
whose template recurs across documents are dropped.

The tree is implemented as a grouping key, and leaves are parsed by aggregation rather than
sequentially. The result is therefore independent of row order, and no leaf has to fit in one task.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    element_at,
    explode,
    greatest,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from marketloom.functions.columns import alias_columns
from marketloom.llm.frames import (
    join_sparse_results,
    document_key,
    stored,
    stores_only_its_result,
    text_bytes,
    with_struct_fields,
)
from marketloom.llm.words import (
    positions_within,
    sizes_to_offsets,
    runs,
    splitmix64_finalize,
    split_words,
)
from marketloom.operators.presence import (
    filter_possible_matches,
    split_by_possible_match,
)

# Tokens treated as variables at any position: numbers, dates, IDs, email addresses and URLs.
VARIABLE_TOKEN = r"[0-9@]|://"
# Lines with more tokens are compared both token by token and as this many groups of adjacent
# tokens. Grouping lets lines that differ at nearby positions share a template.
MAX_FIELDS = 16
# Lines with more words than this are too long to appear in even two texts by chance.
PASSAGE_WORDS = 50


def drop_template_lines(
    docs: DataFrame,
    *,
    min_docs: int = 5,
    depth: int = 2,
    similarity: float = 0.6,
    min_constants: int = 4,
    passage_words: int | None = PASSAGE_WORDS,
    keep_first: bool = False,
    dropped_column: str = "dropped_lines",
) -> DataFrame:
    """Remove recurring lines from ``text`` and list their zero-based numbers in ``dropped_column``.

    A line is recurring if its template appears in at least ``min_docs`` distinct texts. Exact
    duplicate texts count once, as do repeats within a text. Lines share a template if they have the
    same token count, the same first ``depth`` tokens, and enough matching fields: a ``similarity``
    fraction, and at least ``min_constants``. With ``keep_first``, the smallest ``doc_id`` for each
    template keeps its lines, so no template is removed from the corpus entirely.

    A line of more than ``passage_words`` words is also recurring if it appears verbatim in two
    distinct texts. This strips the content that near-duplicates share, so if near-duplicate
    detection has not run yet, pass None and call :func:`drop_shared_passages` afterwards.

    Text is split on line feeds. Blank lines and null or empty texts are preserved; a text whose
    lines are all removed becomes empty. All rows are returned, including duplicates and rows with a
    null ``doc_id``. If present, ``n_chars`` is recomputed for rows whose text changed.
    """
    lines_to_drop = _find_recurring_lines(
        docs, min_docs, depth, similarity, min_constants, passage_words, keep_first
    )
    return _drop_lines(docs, lines_to_drop, dropped_column)


def drop_shared_passages(
    docs: DataFrame,
    *,
    passage_words: int = PASSAGE_WORDS,
    keep_first: bool = False,
    dropped_column: str = "dropped_lines",
) -> DataFrame:
    """Like :func:`drop_template_lines`, but remove only long lines shared by distinct texts."""
    return _drop_lines(
        docs,
        _find_shared_passage_lines(docs, passage_words, keep_first),
        dropped_column,
    )


def _drop_lines(
    docs: DataFrame, lines_to_drop: DataFrame, dropped_column: str
) -> DataFrame:
    lines_by_doc = lines_to_drop.withColumnRenamed("lines", dropped_column)
    annotated = join_sparse_results(
        docs, lines_by_doc, document_key(), {dropped_column: array()}
    )

    is_changed = size(dropped_column) > 0
    text = when(is_changed, _remove_lines_from_text(col(dropped_column))).otherwise(
        col("text")
    )
    cleaned = with_struct_fields(annotated, struct(text.alias("text")))
    if "n_chars" not in docs.columns:
        return cleaned
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn(
        "n_chars", when(is_changed, n_chars).otherwise(col("n_chars"))
    )


@stores_only_its_result
def _find_recurring_lines(
    docs: DataFrame,
    min_docs: int,
    depth: int,
    similarity: float,
    min_constants: int,
    passage_words: int | None,
    keep_first: bool,
) -> DataFrame:
    """Return one row per affected document, with the sorted line numbers to drop in ``lines``."""
    doc_key = document_key()
    lines = stored(_parse_lines(docs, depth))
    long_lines = lines.filter(col("n_tokens") > MAX_FIELDS).withColumn(
        "fields", col("tokens")
    )
    field_templates, token_templates = (
        _infer_templates(df, min_docs, similarity, min_constants)
        for df in (lines, long_lines)
    )
    templates = field_templates.union(token_templates)
    candidates, unmatched = split_by_possible_match(
        lines, templates, {"shape": col("shape")}
    )
    templated = (
        candidates.join(templates, "shape", "left")
        .unionByName(unmatched, allowMissingColumns=True)
        .select(*doc_key, "line", coalesce("template", "shape").alias("template"))
    )
    to_drop = _filter_recurring(templated, min_docs, keep_first)
    if passage_words is not None:
        to_drop = to_drop.union(
            _filter_recurring(_select_passages(lines, passage_words), 2, keep_first)
        )
    return _group_lines_by_document(to_drop)


@stores_only_its_result
def _find_shared_passage_lines(
    docs: DataFrame, passage_words: int, keep_first: bool
) -> DataFrame:
    passages = stored(_select_passages(_parse_lines(docs, depth=0), passage_words))
    return _group_lines_by_document(_filter_recurring(passages, 2, keep_first))


def _select_passages(lines: DataFrame, passage_words: int) -> DataFrame:
    """Select lines over ``passage_words`` words, using their unmasked hash as the ``template``."""
    return lines.filter(col("n_tokens") > passage_words).select(
        *document_key(), "line", col("wording").alias("template")
    )


def _filter_recurring(
    templated: DataFrame, min_docs: int, keep_first: bool
) -> DataFrame:
    recurring = stored(
        templated.groupBy("template")
        .agg(
            *alias_columns(
                n_texts=count_distinct("text_hash"), first_doc=F.min("doc_id")
            )
        )
        .filter(col("n_texts") >= min_docs)
    )
    to_drop = filter_possible_matches(templated, recurring, "template").join(
        recurring, "template"
    )
    if keep_first:
        to_drop = to_drop.filter(~col("doc_id").eqNullSafe(col("first_doc")))
    return to_drop


def _group_lines_by_document(to_drop: DataFrame) -> DataFrame:
    return to_drop.groupBy(*document_key()).agg(
        sort_array(collect_set("line")).alias("lines")
    )


@stores_only_its_result
def _infer_templates(
    lines: DataFrame, min_docs: int, similarity: float, min_constants: int
) -> DataFrame:
    """Infer a ``template`` for each ``shape`` that shares enough fields with others in its leaf."""
    mixed_leaves = stored(
        lines.groupBy("leaf")
        .agg(
            ((count("*") >= min_docs) & (F.min("shape") < F.max("shape"))).alias(
                "is_mixed"
            )
        )
        .filter("is_mixed")
    )
    n_required = greatest(ceil(size("fields") * similarity), lit(min_constants)).cast(
        "int"
    )
    shapes = stored(
        filter_possible_matches(
            lines.filter(size("fields") > n_required), mixed_leaves, "leaf"
        )
        .join(mixed_leaves, "leaf", "left_semi")
        .groupBy("leaf", "shape", "fields")
        .agg(count_distinct("text_hash").alias("n_texts"))
        .withColumn("needed", n_required)
    )
    shape_fields = shapes.select(
        "*", posexplode("fields").alias("place", "field")
    ).select(
        "shape", "needed", "n_texts", xxhash64("leaf", "place", "field").alias("cell")
    )
    field_support = shape_fields.groupBy("cell").agg(F.sum("n_texts").alias("support"))
    frequent_fields = stored(field_support.filter(col("support") >= min_docs))
    # As the corpus grows, more lines share a leaf and a few fields by chance. These cannot have
    # enough constants, so prune them before the per-field join.
    candidates = (
        filter_possible_matches(shape_fields, frequent_fields, "cell")
        .groupBy("shape", "needed")
        .agg(collect_list("cell").alias("cells"))
        .filter(size("cells") >= col("needed"))
        .select("shape", "needed", explode("cells").alias("cell"))
    )

    # A line's constants are its highest-support fields. Additional fields qualify only if their
    # support is comparable, so a common name remains a variable regardless of corpus size.
    cutoff_support = element_at("cells", col("needed"))["support"]
    constants = F.filter("cells", lambda field: 2 * field["support"] > cutoff_support)[
        "cell"
    ]
    return (
        candidates.join(frequent_fields, "cell")
        .groupBy("shape", "needed")
        .agg(
            sort_array(collect_list(struct("support", "cell")), asc=False).alias(
                "cells"
            )
        )
        .filter(size("cells") >= col("needed"))
        .select("shape", xxhash64(sort_array(constants)).alias("template"))
    )


def _remove_lines_from_text(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return transform(array(split("text", "\n")), join_remaining_lines)[0]


def _parse_lines(docs: DataFrame, depth: int) -> DataFrame:
    """Return one row per non-blank line with its ``leaf``, ``fields`` and ``shape`` hashes.

    ``wording`` is a hash of all ``n_tokens`` tokens without masking. For long lines, whose fields
    are groups of adjacent tokens, ``tokens`` holds one hash per token.
    """
    doc_key = document_key()

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, lines in runs(batch["text"]):
                rows = batch.slice(offset, len(lines)).drop_columns("text")
                for name, values in _compute_line_features(lines, depth).items():
                    rows = rows.append_column(name, values)
                yield rows

    lines = (
        docs.select(*alias_columns(**doc_key), "text")
        .select(*doc_key, posexplode(split("text", "\n")).alias("line", "text"))
        .filter(col("text").rlike(r"[^\x20\x09-\x0D]"))
        .withColumn("text", text_bytes())
    )
    features_ddl = (
        "leaf long, fields array<int>, tokens array<int>, n_tokens long, wording long"
    )
    schema = f"{lines.drop('text').schema.toDDL()}, {features_ddl}"
    return lines.mapInArrow(parse_batches, schema).withColumn(
        "shape", xxhash64("leaf", "fields")
    )


def _compute_line_features(lines: Sequence[bytes], depth: int) -> dict[str, pa.Array]:
    words = split_words(lines)
    starts = words.bounds[:-1]
    n_tokens = np.diff(words.bounds)
    matches_variable_pattern = pc.match_substring_regex(
        words.vocabulary, VARIABLE_TOKEN
    )
    is_variable = np.asarray(matches_variable_pattern)[words.codes]
    # Treat mostly numeric lines as data: masking them would make all rows of a table identical.
    n_literals = n_tokens - np.add.reduceat(is_variable, starts, dtype=np.int64)
    is_variable &= np.repeat((n_literals >= 2) & (2 * n_literals >= n_tokens), n_tokens)

    positions = positions_within(words.bounds).astype(np.uint64)
    raw_hashes = words.hashes()
    masked_hashes = np.where(is_variable, np.uint64(1), raw_hashes)
    token_hashes = splitmix64_finalize(masked_hashes + positions)
    leaf = np.add.reduceat(
        token_hashes * (positions < depth), starts
    ) + n_tokens.astype(np.uint64)

    n_fields = np.minimum(n_tokens, MAX_FIELDS)
    field_bounds = sizes_to_offsets(n_fields)
    line = np.repeat(np.arange(len(lines)), n_fields)
    field_starts = (
        starts[line] + positions_within(field_bounds) * n_tokens[line] // n_fields[line]
    )
    field_hashes = np.add.reduceat(token_hashes, field_starts).astype(np.int32)
    is_long = n_tokens > MAX_FIELDS
    long_line_tokens = masked_hashes[np.repeat(is_long, n_tokens)].astype(np.int32)
    return {
        "leaf": pa.array(leaf.view(np.int64)),
        "fields": pa.ListArray.from_arrays(field_bounds, field_hashes),
        "tokens": pa.ListArray.from_arrays(
            sizes_to_offsets(n_tokens * is_long), long_line_tokens
        ),
        "n_tokens": pa.array(n_tokens),
        "wording": pa.array(
            np.add.reduceat(splitmix64_finalize(raw_hashes + positions), starts).view(
                np.int64
            )
        ),
    }
