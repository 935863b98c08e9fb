import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.llm import queries
from marketloom.llm.license_texts import NOTICES
from marketloom.llm.licenses import SuffixAutomaton, scan_licenses
from tests.llm.support import (
    assert_clashing_columns_preserved,
    rows_by_id,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, data_folder, get_physical_plan, collect_rows

NOTICE_BY_LICENSE = dict(NOTICES)
TOKENS = st.lists(st.integers(0, 2), max_size=14)


def maximal_matches(text, sequence, min_length):
    for i in range(len(text)):
        for j in range(len(sequence)):
            pairs = [*zip(text[i:], sequence[j:]), (0, 1)]
            length = next(n for n, (a, b) in enumerate(pairs) if a != b)
            if length >= min_length and not (
                i and j and text[i - 1] == sequence[j - 1]
            ):
                yield i, j, length


@given(st.lists(TOKENS, max_size=4), TOKENS, st.integers(1, 3))
@settings(deadline=None, database=None, max_examples=300)
def test_suffix_automaton_matches_brute_force_search(sequences, text, min_length):
    matches = SuffixAutomaton(sequences).matches(enumerate(text), min_length)
    for index, sequence in enumerate(sequences):
        assert matches[index] == list(maximal_matches(text, sequence, min_length))


def test_matches_are_chained_across_edits_but_not_out_of_order(spark):
    # The company name and the edits are fictional.
    edited = (
        NOTICE_BY_LICENSE["mit"]
        .replace("any person", "every customer of Acme")
        .replace("merge,", "")
    )
    words = NOTICE_BY_LICENSE["mit"].split()
    reordered = " ".join(" ".join(words[n : n + 8]) for n in range(len(words), -1, -8))
    with_long_gap = NOTICE_BY_LICENSE["mit"].replace("including", random_text(50, 1))
    texts = [
        f"{random_text(10, 2)} {edited} {random_text(10, 3)}",
        reordered,
        with_long_gap,
        " ".join(words[:20]),
    ]
    results = rows_by_id(scan_licenses(documents(spark, texts)))
    (span,) = results[0].license_spans
    assert (span.label, span.first_word, span.last_word) == (
        "mit",
        10,
        results[0].n_words - 11,
    )
    assert (span.n_matched, span.verbatim) == (
        len(re.findall(r"\w+", NOTICE_BY_LICENSE["mit"])) - 3,
        False,
    )
    assert not any(results[n].license_spans for n in (1, 2, 3))


def test_selects_best_match_among_similar_notices(spark):
    texts = [
        *NOTICE_BY_LICENSE.values(),
        NOTICE_BY_LICENSE["gpl-3"].replace("This program", "It"),
    ]
    results = rows_by_id(scan_licenses(documents(spark, texts)))
    labels = [
        {span.label for span in results[n].license_spans} for n in range(len(texts))
    ]
    assert labels == [{label} for label in [*NOTICE_BY_LICENSE, "gpl-3"]]


def test_reports_all_overlapping_matches(spark):
    (row,) = scan_licenses(
        documents(spark, ["a b a b a"]), [("x", "a b a"), ("y", "B")]
    ).collect()
    starts = [(span.first_word, span.label) for span in row.license_spans]
    assert starts == [(0, "x"), (1, "y"), (2, "x"), (3, "y")]


def test_handles_extra_columns_and_empty_input_and_rejects_empty_templates(spark):
    scanned = scan_licenses(
        with_clashing_columns(documents(spark, ["cc by nc"]), "n_words")
    )
    assert_clashing_columns_preserved(scanned.collect())
    assert scanned.first().n_words == 3 and "Exchange" not in get_physical_plan(scanned)
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(scanned, [("nothing", "...")])


def test_license_report_matches_brute_force_search(spark, tmp_path):
    edge_cases = [
        None,
        "",
        "CC-BY-NC cc_by_nc",
        "cc by",
        "nc",
        "écc by nc",
        "cc\xa0by nc",
        "cc by nc",
    ]
    edge_cases += [
        f"{random_text(600_000, 1)} Under the MIT license",
        NOTICE_BY_LICENSE["apache-2"],
        "cc by nc " * 20_000,
    ]
    sample = queries.read_table(spark, data_folder("sf0.01"), "documents").select(
        "doc_id", "text"
    )
    docs = sample.union(
        documents(spark, [(None, text) for text in [*edge_cases, "cc by nc"]]).coalesce(
            1
        )
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    def compute_expected_row(doc_id, text):
        words = re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        matches = [
            (start, label)
            for label, phrase in queries.BASE_PHRASES
            for phrase_words in [phrase.encode().split()]
            for start, word in enumerate(words)
            if word == phrase_words[0]
            and words[start : start + len(phrase_words)] == phrase_words
        ]
        starts = [start for start, _ in matches] or [None]
        labels = ",".join(sorted({label for _, label in matches}))
        return doc_id, len(words), len(matches), min(starts), max(starts), labels

    report = queries.license_report(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:6] for row in report],
        [compute_expected_row(*row) for row in collect_rows(docs)],
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in report
    )
    assert all(row.score == bool(row.labels) for row in report)
    assert any("gpl-3" in row.labels for row in report)
