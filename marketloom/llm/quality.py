"""Quality filtering with a hashed n-gram likelihood ratio, using only built-in Spark functions.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets
is fitted on trusted text and another on the whole raw corpus. A document's score is the mean
log-ratio of the two over its n-grams: near 0 for text resembling the trusted text, and strongly
negative for text found only in the raw corpus. The model has a fixed size, so scoring needs no
shuffle.

Exact and near duplicates are downweighted so that each cluster counts as about one text. Otherwise
a heavily duplicated text would dominate the raw n-gram counts and score as low quality.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from marketloom.functions.columns import alias_columns
from marketloom.llm.frames import (
    join_sparse_results,
    stored,
    stores_only_its_result,
    with_struct_fields,
)

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
# Punctuation runs are separate tokens, so noise is recognised regardless of the adjacent word.
TOKEN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
REPEAT_WINDOW = 5

# Weights are fixed-point integers (thousandths), so sums and filter decisions are exact.
_WEIGHT_SCALE = 1000
# A text's integer weight, divided among its duplicates. Integer sums do not depend on row order.
_TEXT_PARTS = 1 << 20
# Duplicates are detected by MinHash: the minimum shingle hash in each of this many hash buckets.
_N_MINHASHES = 16
_PASSAGE_WORDS = 5


@dataclass(frozen=True)
class LikelihoodRatioModel:
    """Per-bucket ``log(P(trusted) / P(raw))`` weights, in thousandths."""

    weights: Sequence[int]

    def score(self, text: Column) -> Column:
        """Return the mean log-ratio of the text's n-grams, or 0 if it has none."""
        weights = split(lit(",".join(map(str, self.weights))), ",").cast("array<long>")

        def average_weights(ngrams: Column) -> Column:
            total = aggregate(
                ngrams,
                lit(0).cast("long"),
                lambda acc, ngram: acc + weights[_bucket(ngram, len(self.weights))],
            )
            return total / greatest(size(ngrams), lit(1)) / _WEIGHT_SCALE

        return _evaluate_once(_ngram_hashes(text), average_weights)


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_docs: int = 20_000
) -> DataFrame:
    """Select documents labelled ``quality`` 1 and not ``toxic`` 1 as the model's target corpus.

    Samples the ``max_docs`` matching ids with the smallest hashes to bound the broadcast size.
    """
    is_trusted = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    trusted_ids = labels.filter(is_trusted).select("doc_id").dropna().distinct()
    sampled_ids = trusted_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(max_docs)
    return docs.join(broadcast(sampled_ids), "doc_id", "left_semi")


def fit_ratio_model(
    raw: DataFrame,
    trusted: DataFrame,
    *,
    n_buckets: int = 1 << 16,
    smoothing: float = 2.0,
) -> LikelihoodRatioModel:
    """Fit a likelihood ratio model from the n-gram counts of every ``text`` in both tables.

    A bucket's ratio is its observed count in the trusted text divided by the count expected from
    the raw corpus. ``smoothing`` is added to both, so low counts have little effect on a weight.
    If there is no trusted text or no raw text, all weights are 0. Null texts are ignored. Within
    each table, the exact and near duplicates of a text together count as one.
    """
    texts = raw.select("text", lit(False).alias("is_trusted")).unionByName(
        trusted.select("text", lit(True).alias("is_trusted"))
    )
    is_trusted = col("is_trusted")
    join_keys = {"is_trusted": is_trusted, "text_hash": xxhash64("text")}

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("parts")).otherwise(0)) / _TEXT_PARTS

    counts = (
        join_sparse_results(
            texts,
            _estimate_duplicate_counts(texts.withColumns(join_keys)),
            join_keys,
            {"n_copies": lit(1)},
        )
        .withColumn("parts", ceil(_TEXT_PARTS / col("n_copies")))
        .transform(_explode_ngrams, "is_trusted", "parts")
        .groupBy(_bucket(col("ngram"), n_buckets).alias("bucket"))
        .agg(
            *alias_columns(
                trusted=count_where(is_trusted), raw=count_where(~is_trusted)
            )
        )
    )
    all_buckets = Window.partitionBy()
    scale = try_divide(
        F.sum("trusted").over(all_buckets), F.sum("raw").over(all_buckets)
    )
    log_ratio = log((col("trusted") + smoothing) / (col("raw") * scale + smoothing))
    weights = dict(
        counts.select(
            "bucket", F.round(log_ratio * _WEIGHT_SCALE).cast("int")
        ).collect()
    )
    return LikelihoodRatioModel(
        [weights.get(bucket) or 0 for bucket in range(n_buckets)]
    )


def score_quality(
    docs: DataFrame,
    model: LikelihoodRatioModel,
    *,
    min_log_ratio: float = -0.5,
    min_words: int = 10,
    max_repeat_pct: int = 20,
) -> DataFrame:
    """Add quality metrics, a ``log_ratio`` score and a ``kept`` flag for each full ``text``.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words inside five-word windows that
    occur more than once). ``base_failed`` flags texts shorter than ``min_words`` or with more than
    ``max_repeat_pct`` percent repeated words. Other texts are kept if they score at least
    ``min_log_ratio``.

    A null or empty text gets 0 for every metric and fails. Each row is scored on its text alone.
    """
    text = coalesce(col("text"), lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": _evaluate_once(lines, _count_duplicates),
            "n_repeat_words": _count_words_in_repeated_windows(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            model.score(text).alias("log_ratio"),
        )

    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_pct * n_words
    )
    return with_struct_fields(
        docs, _evaluate_once(_split_words(text), compute_metrics)
    ).withColumns(
        {"base_failed": failed, "kept": ~failed & (col("log_ratio") >= min_log_ratio)}
    )


@stores_only_its_result
def _estimate_duplicate_counts(texts: DataFrame) -> DataFrame:
    """Return ``is_trusted, text_hash, n_copies`` for each text with exact or near duplicates.

    ``n_copies`` is the text's row count times the median number of distinct texts sharing each of
    its MinHash values. The median makes the estimate robust to small edits and shared footers.
    """
    key_cols = ["is_trusted", "text_hash"]
    signatures = stored(_compute_text_signatures(texts, key_cols))
    min_hashes = signatures.select(*key_cols, explode("marks").alias("mark"))
    shared_hashes = (
        min_hashes.groupBy("is_trusted", "mark").count().filter(col("count") > 1)
    )
    doc_freqs = (
        min_hashes.join(stored(shared_hashes), ["is_trusted", "mark"])
        .groupBy(*key_cols)
        .agg(sort_array(collect_list("count"), asc=False).alias("holders"))
    )
    median_freq = get("holders", ((size("marks") - 1) / 2).cast("int"))
    return (
        signatures.join(doc_freqs, key_cols, "left")
        .select(
            *key_cols, (col("n_rows") * coalesce(median_freq, lit(1))).alias("n_copies")
        )
        .filter(col("n_copies") > 1)
    )


def _compute_text_signatures(texts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and the MinHash signature (``marks``) of each distinct non-blank text."""
    position = col("place")
    shingle_hash = col("passage")
    next_words = (
        get("words", position + offset) for offset in range(1, _PASSAGE_WORDS)
    )
    min_hashes = (
        F.min(when(col("class") == n, shingle_hash)) for n in range(_N_MINHASHES)
    )
    return (
        texts.select(*key_cols, _split_words(col("text")).alias("words"))
        .select("*", posexplode_outer("words").alias("place", "word"))
        .filter(position.isNotNull())
        .select(*key_cols, "place", xxhash64("word", *next_words).alias("passage"))
        .withColumn("class", _bucket(shingle_hash, _N_MINHASHES))
        .groupBy(*key_cols)
        .agg(*alias_columns(n_rows=count_if(position == 0), marks=array(*min_hashes)))
        .withColumn("marks", array_except("marks", array(lit(None).cast("long"))))
    )


def _ngram_hashes(text: Column) -> Column:
    """Hash every unigram and bigram, pairing the last token with the end of the text."""

    def append_bigrams(tokens: Column) -> Column:
        return concat(tokens, _pair_hashes(tokens, 1))

    return _evaluate_once(
        _hash_elements(_extract_matches(coalesce(text, lit("")), TOKEN)), append_bigrams
    )


def _explode_ngrams(texts: DataFrame, *columns: str) -> DataFrame:
    """Return the hashes of :func:`_ngram_hashes` as one ``ngram`` per row.

    Spark supports codegen for this form, but not for higher-order function lambdas.
    """
    position = col("place")
    next_token = get("tokens", position + 1)
    token_hash = xxhash64("token")
    next_hash = when(next_token.isNotNull(), xxhash64(next_token))
    return (
        texts.select(*columns, _extract_matches(col("text"), TOKEN).alias("tokens"))
        .select("*", posexplode_outer("tokens").alias("place", "token"))
        .filter(position.isNotNull())
        .select(
            *columns,
            *alias_columns(single=token_hash, pair=xxhash64(token_hash, next_hash)),
        )
        .unpivot(list(columns), ["single", "pair"], "kind", "ngram")
    )


def _pair_hashes(values: Column, offset: int) -> Column:
    """Hash each value with the one ``offset`` positions later, or alone if there is none."""
    shifted = F.slice(values, offset + 1, size(values))
    return zip_with(values, shifted, lambda a, b: xxhash64(a, b))


def _window_keys(words: Column, width: int) -> Column:
    """Build a key for each sliding window of ``width`` words from two shorter windows' keys."""
    if width == 1:
        return words
    step = width // 2
    return _evaluate_once(
        _window_keys(words, width - step), lambda keys: _pair_hashes(keys, step)
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    def count_repeated_words(windows: Column) -> Column:
        return when(
            _count_duplicates(windows) > 0,
            _count_covered_words(_find_duplicate_positions(windows)),
        ).otherwise(0)

    n_windows = size(words) - REPEAT_WINDOW + 1
    all_windows = F.slice(_window_keys(words, REPEAT_WINDOW), 1, n_windows)
    return when(
        n_windows > 1, _evaluate_once(all_windows, count_repeated_words)
    ).otherwise(0)


def _find_duplicate_positions(values: Column) -> Column:
    """Return the positions of all values that occur more than once, in ascending order."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = get(sorted_entries, i - 1)
            next_entry = get(sorted_entries, i + 1)
            return (prev_entry["value"] == entry["value"]) | (
                next_entry["value"] == entry["value"]
            )

        return F.filter(sorted_entries, is_duplicate)["place"]

    entries = transform(
        values, lambda value, i: struct(*alias_columns(value=value, place=i))
    )
    return sort_array(_evaluate_once(sort_array(entries), find_adjacent_duplicates))


def _count_covered_words(window_starts: Column) -> Column:
    """Count the words covered by at least one window, given ascending start positions."""

    def sum_coverage(starts: Column) -> Column:
        # The gap after the last window is null, which ``least`` ignores.
        word_counts = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(word_counts, lit(0), lambda acc, count: acc + count)

    return _evaluate_once(window_starts, sum_coverage)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _split_words(text: Column) -> Column:
    """Split on ASCII whitespace, equivalent to matching :data:`WORD` without the regex cost."""
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _hash_elements(values: Column) -> Column:
    return transform(values, lambda value: xxhash64(value))


def _bucket(ngram: Column, n_buckets: int) -> Column:
    return pmod(ngram, lit(n_buckets)).cast("int")


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once rather than per element inside a lambda."""
    return transform(array(expr), lambda value: func(value))[0]
