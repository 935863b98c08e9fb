"""Tests for benchmark decontamination. The questions are synthetic, not from any real benchmark."""

import re

import pytest

from marketloom.llm import decontamination, queries
from marketloom.llm.decontamination import find_benchmark_leaks, flag_contaminated
from tests.llm.support import (
    assert_clashing_columns_preserved,
    rows_by_id,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import data_folder, create_df, collect_rows

ITEMS_SCHEMA = {"item_id": "bigint", "text": "string"}
QUESTION_TEMPLATE = (
    "{a} walks {n} {unit} to school and {b} walks twice as far as {a} does. "
    "If {b} stops after {n} {unit}, how many {unit} are left for {b} to walk?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(a="Alice", b="Bob", n=3, unit="miles")


def benchmark(spark, *texts):
    return create_df(spark, list(enumerate(texts)), ITEMS_SCHEMA)


def embed_in_random_text(passage, seed=0):
    return f"{random_text(40, seed)}.\n{passage} {random_text(40, seed + 1)}"


CASES = {
    "verbatim": (BENCHMARK_ITEM, True, False),
    "shouted": (BENCHMARK_ITEM.upper().replace(" ", "\u00a0— "), True, False),
    "lower case": (BENCHMARK_ITEM.lower(), True, False),
    "first half": (BENCHMARK_ITEM[: BENCHMARK_ITEM.index("If")], True, False),
    "other values": (
        QUESTION_TEMPLATE.format(a="Chen", b="Ömer", n="seven", unit="km"),
        True,
        True,
    ),
    "longer values": (
        QUESTION_TEMPLATE.format(a="Mary Jane", b="Li", n="1,250.5", unit="m"),
        True,
        True,
    ),
    "names swapped": (
        QUESTION_TEMPLATE.format(a="Bob", b="Alice", n=4, unit="feet"),
        True,
        True,
    ),
    "two names merged": (
        QUESTION_TEMPLATE.format(a="Chen", b="Chen", n=7, unit="km"),
        False,
        False,
    ),
    "one name split": (
        QUESTION_TEMPLATE.replace("{a}", "Dana", 1).format(
            a="Chen", b="Eli", n=7, unit="km"
        ),
        False,
        False,
    ),
    "a number for a name": (
        QUESTION_TEMPLATE.format(a=5, b=6, n="Chen", unit="Eli"),
        False,
        False,
    ),
    "one shared phrase": (
        "so Bob walks twice as far as Alice does today",
        False,
        False,
    ),
    "clean": (random_text(30, 9), False, False),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    docs = documents(
        spark,
        [
            embed_in_random_text(text, 2 * n)
            for n, (text, _, _) in enumerate(CASES.values())
        ],
    )
    results = rows_by_id(
        flag_contaminated(docs, benchmark(spark, random_text(20, 99), BENCHMARK_ITEM))
    )
    return {name: results[n] for n, name in enumerate(CASES)}


@pytest.mark.parametrize("case", CASES)
def test_classifies_benchmark_item_variants(verdicts, case):
    _, contaminated, reparameterised = CASES[case]
    row = verdicts[case]
    assert (row.contaminated, row.reparameterised) == (contaminated, reparameterised)
    assert row.item_ids == [1] * contaminated


def test_byte_offsets_locate_leak_at_end_of_long_document(spark):
    text = f"é {random_text(700_000, 1)}. {BENCHMARK_ITEM}"
    (leak,) = find_benchmark_leaks(
        documents(spark, [text, "short"]), benchmark(spark, BENCHMARK_ITEM)
    ).collect()
    assert text.encode()[
        leak.start_byte : leak.end_byte
    ].decode() == BENCHMARK_ITEM.rstrip("?")
    assert leak.coverage == 1


def test_ngrams_do_not_cross_document_boundaries(spark):
    words = random_text(8, 1).split()
    split_docs = documents(spark, [" ".join(words[:4]), " ".join(words[4:])]).coalesce(
        1
    )
    assert find_benchmark_leaks(split_docs, benchmark(spark, " ".join(words))).isEmpty()


def test_short_items_require_full_match_and_numeric_items_exact_values(spark):
    items = benchmark(
        spark, "who painted the blue horse", "yes", "1; 2; 3; 4; 5; 6; 7; 8; 9"
    )
    texts = [
        "Who painted the blue horse?",
        "who painted the blue",
        "yes",
        "1 2 3 4 5 6 7 8 9",
    ]
    docs = documents(spark, [*texts, "9; 8; 7; 6; 5; 4; 3; 2; 1"])
    assert sorted(
        collect_rows(find_benchmark_leaks(docs, items).select("doc_id", "item_id"))
    ) == [(0, 0), (3, 2)]


def test_detects_reparameterised_items_with_many_slots(spark):
    format_question = (
        "{} has {} kg, {} has {} kg, and {} has {} kg. How many kg altogether?".format
    )

    def make_series_question(start):
        return f"Find the mean of {', '.join(map(str, range(start, start + 300)))}"

    items = benchmark(
        spark, format_question("Tom", 3, "Ann", 5, "Bob", 7), make_series_question(0)
    )
    texts = [format_question("Eli", 4, "Dana", 6, "Chen", 9), make_series_question(500)]
    texts += [
        format_question("Eli", 4, "Eli", 6, "Chen", 9),
        make_series_question(500).replace("mean", "sum"),
    ]
    leaks = find_benchmark_leaks(
        documents(spark, [embed_in_random_text(text) for text in texts]), items
    )
    actual = collect_rows(
        leaks.select("doc_id", "item_id", "coverage", "reparameterised")
    )
    assert sorted(actual) == [(0, 0, 1.0, True), (1, 1, 1.0, True)]


def test_saturated_filter_does_not_change_results(unmerged, monkeypatch):
    monkeypatch.setattr(decontamination, "_FILTER_WORDS", (1, 1))
    docs = documents(
        unmerged, [embed_in_random_text(BENCHMARK_ITEM), random_text(500, 5)]
    )
    leaks = find_benchmark_leaks(
        docs, benchmark(unmerged, BENCHMARK_ITEM, random_text(300, 6))
    )
    assert collect_rows(leaks.select("doc_id", "item_id")) == [(0, 0)]


def test_handles_nulls_duplicates_and_clashing_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, BENCHMARK_ITEM),
        (None, "clean"),
        (3, BENCHMARK_ITEM),
        (3, BENCHMARK_ITEM),
        (3, "clean"),
    ]
    docs = with_clashing_columns(documents(spark, rows), "Contaminated")
    items = create_df(
        spark,
        [(None, BENCHMARK_ITEM), (None, BENCHMARK_ITEM), (1, None), (2, "")],
        ITEMS_SCHEMA,
    )
    flagged = flag_contaminated(docs, with_clashing_columns(items)).collect()
    assert len(flagged) == len(rows)
    assert all(row.contaminated == (row.text == BENCHMARK_ITEM) for row in flagged)
    assert_clashing_columns_preserved(flagged)


def test_handles_empty_inputs(spark):
    assert flag_contaminated(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEM)
    ).isEmpty()
    assert (
        not flag_contaminated(documents(spark, [BENCHMARK_ITEM]), benchmark(spark))
        .first()
        .contaminated
    )


def test_matches_brute_force_search_on_sample_data(spark):
    data_dir = data_folder("sf0.01")

    def read_normalized_texts(table):
        rows = collect_rows(queries.read_table(spark, data_dir, table))
        return {
            row[0]: " ".join(["", *re.findall(r"\w+", row[1].lower()), ""])
            for row in rows
        }

    items = read_normalized_texts("benchmark")
    expected = {
        doc_id: [item_id for item_id, item in sorted(items.items()) if item in text]
        for doc_id, text in read_normalized_texts("documents").items()
    }
    actual = queries.benchmark_contamination(spark, data_dir).select(
        "doc_id", "item_ids"
    )
    assert any(expected.values()) and dict(collect_rows(actual)) == expected
