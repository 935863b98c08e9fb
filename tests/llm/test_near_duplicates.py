import random
from collections import defaultdict
from itertools import combinations

import pytest

from marketloom.llm import near_duplicates, queries
from marketloom.llm.clusters import linked_clusters
from marketloom.llm.components import connected_components
from marketloom.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    random_words,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, data_folder, create_df, collect_rows

STRICT_MINHASH = MinHash(threshold=0.85)


def reference_connected_components(edges):
    parent = {}

    def find_root(node):
        while node in parent:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        if low != high:
            parent[high] = low
    return find_root


def groups_by_brute_force(texts):
    """Group near duplicates by the exact Jaccard similarity of all pairs that share a shingle."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    find_root = reference_connected_components(
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 85 * len(shingle_sets[a] | shingle_sets[b])
    )
    return [
        (n, len(shingles), find_root(n), find_root(n) == n)
        for n, shingles in shingle_sets.items()
    ]


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return words


@pytest.fixture(scope="module")
def crowded_texts():
    """Near-threshold variants, a chain of overlapping texts, a shared passage and exact duplicates."""
    rng = random.Random(1)
    original = random_words(120, 1)
    passage = random_words(100, 2)
    texts = [apply_random_edits(original, rng.randint(1, 4), rng) for _ in range(150)]
    texts += [apply_random_edits(text, 1, rng) for text in texts[:40]]
    chain_words = random_words(600, 3)
    texts += [chain_words[start : start + 100] for start in range(0, 500, 7)]
    texts += [passage + random_words(rng.randrange(3, 60), 100 + n) for n in range(150)]
    texts += [apply_random_edits(text, 1, rng) for text in texts[-30:]] + [
        texts[0]
    ] * 200
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("block_size", [16, 1024])
def test_skewed_buckets_match_brute_force(unmerged, crowded_texts, block_size):
    actual = near_duplicate_groups(
        documents(unmerged, crowded_texts), STRICT_MINHASH, block_size=block_size
    )
    assert_same_rows(
        collect_rows(actual), groups_by_brute_force(dict(enumerate(crowded_texts)))
    )


def test_documents_sharing_only_a_passage_are_not_compared(spark, monkeypatch):
    group_sizes = []

    def linked_clusters_spy(members, *args):
        group_sizes.extend(
            row["count"] for row in members.groupBy("group").count().collect()
        )
        return linked_clusters(members, *args)

    monkeypatch.setattr(near_duplicates, "linked_clusters", linked_clusters_spy)
    texts = [
        f"{random_text(100, 0)} {random_text(25, n // 2 + 1)} {n}" for n in range(1000)
    ]
    actual = near_duplicate_groups(
        documents(spark, texts), STRICT_MINHASH, block_size=32
    )
    assert all(row.component_id == row.doc_id // 2 * 2 for row in actual.collect())
    assert max(group_sizes) <= 32


def test_similarity_threshold_is_inclusive(spark):
    texts = []
    for seed in range(200):
        words = random_words(104, seed)
        texts += [" ".join(words), " ".join(words[: 89 - seed % 2])]
    actual = near_duplicate_groups(documents(spark, texts), STRICT_MINHASH)
    assert {row.doc_id for row in actual.collect() if not row.kept} == set(
        range(1, 400, 4)
    )


def test_edge_case_texts_match_brute_force(spark):
    long_text = random_text(300_000, 1)
    texts = [
        None,
        None,
        "",
        " \n",
        "a b",
        "A\tB",
        "b a",
        "É",
        "é",
        "a\xa0b",
        "x " * 9,
        "x " * 5,
    ]
    texts += [
        "x " * 4,
        long_text,
        f"{long_text} more",
        f"{long_text} {random_text(60_000, 2)}",
    ]
    actual = near_duplicate_groups(documents(spark, texts), STRICT_MINHASH)
    assert_same_rows(
        collect_rows(actual), groups_by_brute_force(dict(enumerate(texts)))
    )


def test_handles_null_and_duplicate_ids_and_preserves_extra_columns(spark):
    rows = [
        (None, "a"),
        (-1, "a"),
        (-1, "a"),
        (2, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (4, "c"),
    ]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows), "kept")
    ).collect()
    assert_same_rows([row[:2] for row in deduplicated], [*rows[:3], (4, "c")])
    assert_clashing_columns_preserved(deduplicated)


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_data_matches_brute_force(spark):
    folder = data_folder("sf0.01")
    texts = dict(
        collect_rows(
            queries.read_table(spark, folder, "documents").select("doc_id", "text")
        )
    )
    actual = queries.near_duplicate_report(spark, folder)
    assert_same_rows(collect_rows(actual), groups_by_brute_force(texts))


def test_connected_components_on_path_star_and_random_graphs(unmerged):
    rng = random.Random(3)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((1000, n) for n in range(500, 1500))]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ] * 2
    edges_df = create_df(
        unmerged, [*edges, (None, 1), (9000, 9000)], {"a": "bigint", "b": "bigint"}
    )
    find_root = reference_connected_components(edges)
    nodes = {node for edge in edges for node in edge}
    expected = [(node, find_root(node)) for node in nodes if find_root(node) != node]
    assert_same_rows(collect_rows(connected_components(edges_df)), expected)
