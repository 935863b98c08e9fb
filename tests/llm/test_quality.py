import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, xxhash64

from marketloom.llm import queries
from marketloom.llm.quality import (
    LikelihoodRatioModel,
    fit_ratio_model,
    score_quality,
    select_trusted_documents,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    rows_by_id,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    data_folder,
    create_df,
    get_physical_plan,
    collect_rows,
    measure_shuffle_bytes,
)

LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
NEUTRAL_MODEL = LikelihoodRatioModel([0])


def reference_metrics(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = list(zip(*(words[shift:] for shift in range(5))))
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(2)
    parts = [
        "a ",
        "a ",
        "a ",
        "b ",
        "A\n",
        "a\n",
        "\r\n",
        " \n",
        "📦\v",
        "#<",
        "\xa0",
        "\x1c",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    phrase = random_text(5, 1)
    texts += [
        None,
        "",
        f"{phrase} {random_text(40, 2)} {phrase}",
        f"{phrase} {random_text(39, 2)} {phrase}",
    ]
    texts += [f"{phrase} {random_text(200_000, 3)} {phrase}", "x\n" * 50_000]
    scored = score_quality(documents(spark, texts), NEUTRAL_MODEL).filter(
        "kept OR base_failed"
    )
    actual = collect_rows(scored.orderBy("doc_id").select(*METRIC_COLUMNS))
    assert actual == [reference_metrics(text) for text in texts]


def test_scores_match_unhashed_reference(spark):
    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return [*tokens, *zip(tokens, [*tokens[1:], None])]

    trusted = ["the cat sat on the mat.", "the dog sat."]
    raw = [*trusted, "buy now!!! buy now!!!", "the cat!!!"]
    model = fit_ratio_model(documents(spark, [*raw, None]), documents(spark, trusted))
    trusted_counts, raw_counts = (
        Counter(g for t in texts for g in extract_ngrams(t)) for texts in (trusted, raw)
    )
    scale = trusted_counts.total() / raw_counts.total()
    for row in score_quality(documents(spark, [*raw, "unseen"]), model).collect():
        log_ratios = [
            math.log((trusted_counts[g] + 2) / (raw_counts[g] * scale + 2))
            for g in extract_ngrams(row.text)
        ]
        assert row.log_ratio == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=1e-3
        )


@pytest.mark.parametrize("weight, kept", [(-500, True), (-501, False)])
def test_score_threshold_is_inclusive(spark, weight, kept):
    scored = score_quality(
        documents(spark, [random_text(13, 1)]), LikelihoodRatioModel([weight])
    )
    assert scored.first().kept == kept


def test_model_generalizes_to_held_out_labels(spark):
    folder = data_folder("sf0.01")
    docs, labels = (
        queries.read_table(spark, folder, name) for name in ("documents", "labels")
    )
    is_held_out = xxhash64("doc_id") > 0
    scored = queries.score_documents(docs, labels.filter(~is_held_out))
    held_out = scored.join(labels.filter(is_held_out), "doc_id").filter(
        ~col("base_failed")
    )
    keep_rates = dict(
        collect_rows(held_out.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_fit_deduplicates_raw_and_trusted_documents(unmerged):
    texts = [random_text(30, seed) for seed in range(4)]

    def fit(raw, trusted):
        return fit_ratio_model(
            documents(unmerged, raw), documents(unmerged, trusted), n_buckets=64
        )

    assert fit(texts + texts[1:3] * 31, texts[:2] + texts[:1] * 7) == fit(
        texts, texts[:2]
    )


def test_unique_texts_are_not_shuffled(unmerged):
    texts = [random_text(2000, seed) for seed in range(100)]
    raw = documents(unmerged, texts + texts[:2])
    trusted = documents(unmerged, texts[:10])
    shuffle_bytes = measure_shuffle_bytes(
        unmerged, lambda: fit_ratio_model(raw, trusted, n_buckets=64)
    )
    assert shuffle_bytes < sum(map(len, texts)) / 4


def test_trusted_documents_are_filtered_by_label_and_capped(spark):
    rows = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, 0, 0),
        (4, None, 0),
        (None, 1, 0),
    ]
    docs = documents(spark, ["text"] * 6)
    labels = create_df(spark, rows, LABELS_SCHEMA)
    assert set(rows_by_id(select_trusted_documents(docs, labels))) == {0, 1}
    assert select_trusted_documents(docs, labels, max_docs=1).count() == 1


def test_only_base_rules_apply_without_labels(spark):
    rows = [
        (None, random_text(10, 1)),
        (1, random_text(10, 1)),
        (1, random_text(10, 1)),
        (2, random_text(9, 1)),
        (3, None),
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "kept", "n_words", "is_trusted"
    )
    scored = queries.score_documents(
        docs, create_df(spark, [], LABELS_SCHEMA)
    ).collect()
    expected = [(None, True), (1, True), (1, True), (2, False), (3, False)]
    assert_same_rows([(row.doc_id, row.kept) for row in scored], expected)
    assert_clashing_columns_preserved(scored)


def test_empty_input(spark):
    assert (
        queries.score_documents(
            documents(spark, []), create_df(spark, [], LABELS_SCHEMA)
        ).collect()
        == []
    )


def test_scoring_plan_has_no_python_operators_or_shuffles(spark):
    plan = get_physical_plan(queries.quality_report(spark, data_folder("sf0.001")))
    assert not re.search("Python|Arrow|Pandas|RDD|Exchange", plan)
