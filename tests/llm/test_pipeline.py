"""Tests for the corpus pipeline, using a small synthetic corpus that exercises every filter stage."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from marketloom.llm import queries
from marketloom.llm.frames import stored
from tests.llm.support import rows_by_id, documents, random_text, with_clashing_columns
from tests.support import (
    assert_same_rows,
    data_folder,
    create_df,
    losing_executors,
    collect_rows,
    measure_shuffle_bytes,
)

BENCHMARK_ITEM = random_text(20, 100)
CLEAN_DOCS = {
    n: f"{random_text(100, n)}\nRead {n} more stories like this" for n in range(10, 20)
}
EDGE_CASE_DOCS = {
    0: None,
    1: "too short",
    2: " ".join(f"{word} $$$ ###" for word in random_text(300, 2).split()),
    30: random_text(100, 30),
    31: random_text(100, 30),
    32: f"{random_text(100, 30)} and more",
    40: f"{random_text(50, 40)} {BENCHMARK_ITEM} {random_text(50, 41)}",
    **{
        n: f"This page {n} has moved and can no longer be found here"
        for n in range(50, 56)
    },
    None: random_text(100, 60),
}


def write_corpus(spark, folder, texts):
    docs = documents(spark, list(texts.items())).withColumn("n_chars", length("text"))
    labels_schema = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
    tables = {
        "documents": with_clashing_columns(
            docs, "kept", "dropped_lines", "contaminated", "length"
        ),
        "labels": create_df(
            spark,
            [(n, 1, 0) for n in texts if n in CLEAN_DOCS or n == 50],
            labels_schema,
        ),
        "benchmark": create_df(
            spark, [(0, BENCHMARK_ITEM)], {"item_id": "bigint", "text": "string"}
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return tables["documents"]


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    docs = write_corpus(spark, tmp_path, CLEAN_DOCS | EDGE_CASE_DOCS)
    packed = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    remaining_ids = {*CLEAN_DOCS, *EDGE_CASE_DOCS}
    removed_by_stage = [{0, 1, 2}, set(range(51, 56)), {31, 32}, {40}]
    for (name, _), removed_ids in zip(corpus_pipeline.STAGES, removed_by_stage):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        remaining_ids = remaining_ids - removed_ids
        assert stage_df.dtypes == docs.dtypes
        assert set(rows_by_id(stage_df)) == remaining_ids
    final_rows = rows_by_id(stage_df)
    assert [final_rows[n].text for n in (10, 11)] == [
        CLEAN_DOCS[10],
        random_text(100, 11),
    ]
    assert all(
        row.n_chars == len(row.text) and row.kept == "kept"
        for row in final_rows.values()
    )
    assert {row.doc_id for row in packed.collect()} == remaining_ids


@pytest.mark.parametrize("n_edits", [0, 1])
def test_keeps_one_copy_of_heavily_duplicated_clean_text(spark, tmp_path, n_edits):
    def make_duplicate(n):
        words = random_text(120, 70).split()
        words[n % 120 : n % 120 + n_edits] = random_text(n_edits, n).split()
        return " ".join(words)

    unique_docs = CLEAN_DOCS | {n: random_text(20, n) for n in range(200, 390)}
    duplicate_docs = {1000: random_text(120, 70)} | {
        n: make_duplicate(n) for n in range(1001, 1100)
    }
    write_corpus(spark, tmp_path, unique_docs | duplicate_docs)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in packed.collect()} == {*unique_docs, 1000}


def test_deduplicates_shared_passage_and_drops_near_duplicates_entirely(spark):
    passage = random_text(51, 1)
    article = random_text(100, 2)
    texts = [
        f"{random_text(40, 3)}\n{passage}",
        f"{random_text(40, 4)}\n{passage}",
        article,
        f"{article}\nend",
    ]
    docs = corpus_pipeline.remove_boilerplate(spark, documents(spark, texts), "")
    deduplicated = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(collect_rows(deduplicated)) == [
        (0, texts[0]),
        (1, random_text(40, 4)),
        (2, article),
    ]


def test_clean_texts_are_not_shuffled_before_near_duplicate_stage(unmerged, tmp_path):
    texts = {
        n: random_text(999, n).replace(" ", "") + f" {random_text(12, n + 500)}"
        for n in range(100, 300)
    }
    write_corpus(unmerged, tmp_path, {})
    docs = documents(unmerged, list(texts.items()))
    output_rows = []

    def run_initial_stages():
        filtered = stored(
            corpus_pipeline.keep_good_documents(unmerged, docs, str(tmp_path))
        )
        output_rows.extend(
            collect_rows(
                corpus_pipeline.remove_boilerplate(unmerged, filtered, str(tmp_path))
            )
        )

    assert (
        measure_shuffle_bytes(unmerged, run_initial_stages)
        < sum(map(len, texts.values())) / 2
    )
    assert sorted(output_rows) == list(texts.items())


def test_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, {})
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicate_report, queries.document_shards, queries.archived_pages],
)
def test_results_are_unchanged_after_executor_loss(spark, query):
    folder = data_folder("sf0.001")
    with losing_executors(spark):
        actual = collect_rows(query(spark, folder))
    assert_same_rows(actual, collect_rows(query(spark, folder)))
