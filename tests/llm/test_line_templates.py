"""Tests for boilerplate line removal. The bylines and log lines are synthetic."""

from collections import defaultdict

from pyspark.sql.functions import length

from marketloom.llm import queries
from marketloom.llm.line_templates import drop_template_lines
from tests.llm.support import (
    assert_clashing_columns_preserved,
    rows_by_id,
    documents,
    random_words,
    random_text,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    data_folder,
    collect_rows,
    measure_shuffle_bytes,
)

NAMES = random_words(400, 0)


def retained_lines(spark, lines, **options):
    """Append each line to its own document and return the lines kept after template removal."""
    bodies = [random_text(12, seed) for seed in range(1, len(lines) + 1)]
    docs = documents(spark, [f"{body}\n{line}" for body, line in zip(bodies, lines)])
    results = rows_by_id(drop_template_lines(docs, **options))
    assert all(results[n].text.split("\n")[0] == body for n, body in enumerate(bodies))
    return [line for n, line in enumerate(lines) if not results[n].dropped_lines]


def test_drops_template_lines_and_keeps_content(unmerged):
    notice = random_text(70, 1000)
    template_lines = [
        *["Share this page"] * 5,
        *(f"Page {n} of 120" for n in range(5)),
        *(f"2024-01-0{n} request from {n}@example.org was served" for n in range(5)),
        *(
            f"Posted by {a} in the {b} section today"
            for a, b in zip(NAMES[:60], NAMES[60:])
        ),
        *(f"Posted by our own staff writer called {name}" for name in NAMES[:5]),
        *(
            f"Written for us by {NAMES[n % 7]} and edited by {NAMES[n // 7]}"
            for n in range(49)
        ),
        *(f"{notice} {name} {notice}" for name in NAMES[:5]),
    ]
    content_lines = [
        *["Only four pages say this"] * 4,
        f"Posted by {random_text(6, 2000)}",
        *(f"It is {random_text(6, 3000 + n)}" for n in range(8)),
        *(f"It was a {name}" for name in NAMES[:8]),
        *(f"{n} {n * 7} {n * 13} total" for n in range(8)),
    ]
    assert retained_lines(unmerged, template_lines + content_lines) == content_lines


def test_detects_long_templates_with_scattered_variables(spark):
    def make_line(seed, variable_positions):
        words = random_words(64, 500)
        for pos, word in zip(variable_positions, random_words(64, seed)):
            words[pos] = word
        return " ".join(words)

    template_lines = [make_line(600 + n, range(5, 61, 8)) for n in range(6)]
    assert retained_lines(spark, template_lines) == []
    half_matching_lines = [make_line(600 + n, range(3, 64, 2)) for n in range(6)]
    assert retained_lines(spark, half_matching_lines) == half_matching_lines


def test_keep_first_retains_lines_for_lowest_doc_id(spark):
    lines = [f"Page {n} of 9" for n in range(6)]
    assert retained_lines(spark, lines, keep_first=True) == lines[:1]


def test_drops_lines_over_fifty_words_shared_by_two_documents(spark):
    content_lines = [random_text(50, 100)] * 2 + [
        f"{random_text(60, 101)} {n}" for n in range(2)
    ]
    assert (
        retained_lines(spark, [random_text(51, 102)] * 2 + content_lines)
        == content_lines
    )


def test_duplicate_documents_and_repeats_within_a_document_count_once(spark):
    texts = ["an article\nthat was copied"] * 9 + ["the same chorus\n" * 9]
    cleaned = drop_template_lines(documents(spark, texts))
    assert sorted(collect_rows(cleaned)) == [
        (n, text, []) for n, text in enumerate(texts)
    ]


def test_documents_without_boilerplate_are_not_shuffled(unmerged):
    bodies = [random_text(2000, seed) for seed in range(1, 101)]
    bylines = [f"\nPosted by our own staff writer called {name}" for name in NAMES[:5]]
    docs = documents(unmerged, [a + b for a, b in zip(bodies, bylines)] + bodies[5:])
    rows = []
    shuffle_bytes = measure_shuffle_bytes(
        unmerged, lambda: rows.extend(drop_template_lines(docs).collect())
    )
    assert [row.text for row in sorted(rows)] == bodies
    assert shuffle_bytes < sum(map(len, bodies)) / 4


def test_handles_edge_case_rows(spark):
    footer = "all rights reserved"
    long_text = "\n".join(random_words(60_000, 1))
    cases = [
        (None, None, None),
        (1, "", ""),
        (2, " \n\t\n", " \n\t\n"),
        (3, footer, ""),
        (None, f"a\r\n {footer}\r\n\r\nb\n", "a\r\n\r\nb\n"),
        *[(4, f"{footer}\nc\n{footer}", "c")] * 2,
        (4, f"d\n{footer}", "d"),
        (5, long_text.replace("\n", f"\n{footer}\n"), long_text),
    ]
    docs = documents(spark, [case[:2] for case in cases]).withColumn(
        "n_chars", length("text")
    )
    rows = drop_template_lines(
        with_clashing_columns(docs, "line", "dropped_lines")
    ).collect()
    expected = [
        (doc_id, text, None if text is None else len(text)) for doc_id, _, text in cases
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert_clashing_columns_preserved(rows)


def test_handles_empty_input(spark):
    assert drop_template_lines(documents(spark, [])).collect() == []


def test_drops_repeated_lines_and_few_others_from_sample_data(spark):
    data_dir = data_folder("sf0.01")
    docs = rows_by_id(queries.read_table(spark, data_dir, "documents"))
    texts_by_line = defaultdict(set)
    for doc in docs.values():
        for line in doc.text.split("\n"):
            texts_by_line[line].add(doc.text)

    n_repeated = n_extra = 0
    for doc_id, row in rows_by_id(
        queries.documents_without_boilerplate(spark, data_dir)
    ).items():
        lines = list(enumerate(docs[doc_id].text.split("\n")))
        expected = {
            n for n, line in lines if line.strip() and len(texts_by_line[line]) >= 5
        }
        assert expected <= set(row.dropped_lines)
        assert row.text == "\n".join(
            line for n, line in lines if n not in row.dropped_lines
        )
        n_repeated = n_repeated + len(expected)
        n_extra = n_extra + row.n_dropped_lines - len(expected)
    assert n_extra < 0.1 * n_repeated
