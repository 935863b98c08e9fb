import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, input_file_name

from marketloom.llm import queries
from marketloom.llm.frames import add_row_numbers
from marketloom.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.support import (
    assert_clashing_columns_preserved,
    rows_by_id,
    documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, data_folder, collect_rows


def assert_evenly_sharded(rows, n_shards):
    assert sorted(row.slot * n_shards + row.shard for row in rows) == list(
        range(len(rows))
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_feistel_permutation_is_bijective(size):
    permutation = FeistelPermutation(size, seed=3)
    positions = permutation.apply(range(size))
    assert (
        sorted(positions) == permutation.invert(positions).tolist() == list(range(size))
    )


def test_permutes_large_range_without_materializing_it():
    permutation = FeistelPermutation(10**17 + 1)
    indices = [0, 12345, 10**17]
    assert permutation.invert(permutation.apply(indices)).tolist() == indices
    with pytest.raises(ValueError):
        permutation.apply([10**17 + 1])


def test_positions_are_uncorrelated_with_input_order_neighbours_and_other_seeds():
    first, second = (
        FeistelPermutation(20_000, seed).apply(range(20_000)) for seed in (0, 1)
    )
    for a, b in [(first, np.arange(20_000)), (first, second), (first[1:], first[:-1])]:
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.03


def test_sharding_of_edge_case_rows_is_independent_of_order_and_partitioning(
    spark, unmerged
):
    rows = [(None, None), (None, "a"), (1, ""), (1, "tie"), (2, "x" * 3_000_000)]
    rows += [(7, "same")] * 9
    coalesced = assign_shards(documents(spark, rows).coalesce(1), 4)
    repartitioned = assign_shards(documents(unmerged, rows[::-1]).repartition(3), 4)
    assert_evenly_sharded(coalesced.collect(), 4)
    assert_same_rows(collect_rows(coalesced), collect_rows(repartitioned))


def test_preserves_extra_columns(spark):
    docs = with_clashing_columns(documents(spark, ["a", "b", "c"]), "shard", "slot")
    rows = assign_shards(docs.withColumn("tags", expr("map('k', doc_id)")), 5).collect()
    assert_evenly_sharded(rows, 5)
    assert_clashing_columns_preserved(rows)


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []


def test_row_numbering_splits_skewed_key_across_tasks(unmerged):
    skewed_df = unmerged.range(9000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id"
    )
    numbered, n_rows = add_row_numbers(skewed_df, ["doc_id"], "number")
    rows = numbered.select("number", input_file_name()).collect()
    assert sorted(number for number, _ in rows) == list(range(n_rows))
    assert max(Counter(file for _, file in rows).values()) < 2700


def test_writes_each_shard_in_slot_order(unmerged, tmp_path):
    write_shards(
        assign_shards(documents(unmerged, ["text"] * 100), 3), f"{tmp_path}/out"
    )
    for shard, size in enumerate([34, 33, 33]):
        part_files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        slots = [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(size))


def test_sample_shard_assignments_match_permutation(spark):
    folder = data_folder("sf0.01")
    docs = rows_by_id(queries.read_table(spark, folder, "documents"))
    positions = FeistelPermutation(len(docs)).apply(range(len(docs)))
    expected = [
        (
            doc_id,
            len(text) + 16,
            zlib.crc32(text),
            "rows",
            position % 40,
            position // 40,
            None,
        )
        for doc_id, position in zip(sorted(docs), positions)
        for text in [docs[doc_id].text.encode()]
    ]
    assert sorted(collect_rows(queries.document_shards(spark, folder))) == expected
