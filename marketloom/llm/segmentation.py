"""Word segmentation of concatenated names such as ``bestcasinobonus``, using unigram Viterbi.

The word counts stay in a DataFrame regardless of size. Each distinct name is joined with the counts
of its own substrings, and the Viterbi search runs only on that small lattice.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    least,
    left,
    lit,
    log,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    xxhash64,
)

from marketloom.functions.columns import alias_columns
from marketloom.llm.frames import stored
from marketloom.operators.frames import literal_rows

LETTERS = r"\p{L}+"
MAX_WORD_LENGTH = 24

# Per-letter penalty for an out-of-vocabulary (OOV) word, relative to a word seen once.
_UNKNOWN_LETTER_LOG_PROB = math.log(0.1)


def count_words(
    texts: DataFrame, known_words: Sequence[str] = (), known_share: float = 1e-4
) -> DataFrame:
    """Count lowercased words in ``text``, returning a ``word, count`` model for :func:`segment`.

    Each of ``known_words`` gets a pseudocount of ``known_share`` times the total (at least 1), so
    it is in the vocabulary even if unseen. Words longer than :data:`MAX_WORD_LENGTH` are not
    counted.
    """
    words = regexp_extract_all(col("text"), lit(LETTERS), 0)
    observed_counts = stored(
        texts.select(explode(words).alias("word"))
        .groupBy("word")
        .count()
        .filter(F.length("word") <= MAX_WORD_LENGTH)
    )
    pseudocount = max(round(_sum_word_counts(observed_counts) * known_share), 1)
    rows = [(word, pseudocount) for word in known_words]
    known_counts = literal_rows(
        texts.sparkSession, rows, {"word": "string", "count": "bigint"}
    )
    grouped = observed_counts.union(known_counts).groupBy(lower("word").alias("word"))
    return stored(grouped.agg(F.sum("count").alias("count")))


def segment(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return ``name, words`` for each distinct non-null, non-empty ``name``.

    ``words`` is the most likely segmentation under the unigram model and covers the whole name.
    Consecutive letters that match no known word stay together. Ties go to the longer last word.
    """
    log_total = math.log(_sum_word_counts(word_counts) + 2)
    max_length = least(F.length("name") - col("start"), lit(MAX_WORD_LENGTH))
    names = names.select("name").filter(F.length("name") > 0).distinct()
    matches = (
        names.withColumn("start", explode(sequence(lit(0), F.length("name") - 1)))
        .select(
            xxhash64("name").alias("name_hash"),
            "start",
            col("name").substr(col("start") + 1, max_length).alias("rest"),
        )
        .withColumn("length", explode(sequence(lit(1), F.length("rest"))))
        .withColumn("word", left("rest", col("length")))
        .join(word_counts, "word")
    )
    edge = struct("start", "length", (log("count") - log_total).alias("log_p"))
    lattices = matches.groupBy("name_hash").agg(collect_list(edge).alias("lattice"))

    @arrow_udf("array<string>")
    def segment_batch(name_batch: pa.Array, lattice_batch: pa.Array) -> pa.Array:
        pairs = zip(name_batch.to_pylist(), lattice_batch.to_pylist())
        segmentations = [
            _viterbi(name, lattice or [], log_total) for name, lattice in pairs
        ]
        return pa.array(segmentations, pa.list_(pa.string()))

    return names.join(lattices, xxhash64("name") == col("name_hash"), "left").select(
        "name", *alias_columns(words=segment_batch("name", "lattice"))
    )


def _sum_word_counts(word_counts: DataFrame) -> int:
    return word_counts.agg(F.sum("count")).first()[0] or 0


def _viterbi(name: str, lattice: Sequence[dict], log_total: float) -> list[str]:
    edges_by_end = defaultdict(list)
    for edge in lattice:
        edges_by_end[edge["start"] + edge["length"]].append(
            (edge["start"], edge["log_p"])
        )

    def score_oov(start: int, end: int) -> float:
        return (end - start) * _UNKNOWN_LETTER_LOG_PROB - log_total

    # For each prefix: the log-probability of its best segmentation and the start of its last word.
    best_scores, backpointers = [0.0], [0]
    # The OOV penalty is constant per letter, so only the best OOV start needs to be tracked.
    oov_start = 0
    for end in range(1, len(name) + 1):
        edges = [*edges_by_end[end], (oov_start, score_oov(oov_start, end))]
        score, length = max(
            (best_scores[start] + log_p, end - start) for start, log_p in edges
        )
        best_scores.append(score)
        backpointers.append(end - length)
        if score + score_oov(end, end) > best_scores[oov_start] + score_oov(
            oov_start, end
        ):
            oov_start = end

    words, end = [], len(name)
    while end:
        words.append(name[backpointers[end] : end])
        end = backpointers[end]
    return words[::-1]
