"""Split candidate groups into clusters of linked members without materializing all pairs.

Each task processes a tile, a bounded subset of one group. It flood-fills the tile from its first
member and returns one row per member, regardless of the number of links. Most groups fit in one
tile. Larger groups are hash-partitioned into blocks with the hub replicated to each, so a large set
of near-duplicates takes one pass. Only members not connected to the hub are then compared with the
other blocks, which ensures that no link is missed.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from marketloom.llm.frames import stored
from marketloom.llm.words import to_objects

# Takes a member's index and candidate indices within a tile; returns a mask of linked candidates.
LinkTest = Callable[[int, np.ndarray], np.ndarray]


def linked_clusters(
    members: DataFrame,
    payloads: DataFrame,
    link_test_factory: Callable[[Sequence[bytes]], LinkTest],
    block_weight: int,
) -> DataFrame:
    """Return distinct ``root, id`` rows for clusters of two or more members.

    ``root`` is the id of the cluster's representative member. ``members`` has columns
    ``group, id, weight, centrality``; the member with the highest centrality is the group's hub.
    ``payloads`` has columns ``id, payload``. ``link_test_factory`` receives the payloads of one
    tile, whose total weight is at most about twice ``block_weight``.

    Any two linked members of a group share a cluster, and every cluster is connected by links.
    Clusters may overlap.
    """
    members = members.select("group", "id", "weight", "centrality")
    n_blocks = ceil(F.sum("weight") / block_weight)
    hub = min_by("id", struct(-col("centrality"), "id"))
    large_groups = stored(
        members.groupBy("group")
        .agg(n_blocks.alias("n_blocks"), hub.alias("hub"))
        .filter(col("n_blocks") > 1)
    )
    is_hub = col("id") == col("hub")

    def cluster_tiles(assignments: DataFrame) -> DataFrame:
        def cluster_tile(tile: pa.Table) -> pa.Table:
            return _flood_fill_clusters(tile, link_test_factory)

        tiles = assignments.select("group", "tile", "id", "centrality").join(
            payloads, "id"
        )
        schema = "group long, id long, root long, size long"
        return tiles.groupBy("group", "tile").applyInArrow(cluster_tile, schema)

    with_block_counts = members.join(large_groups, "group", "left").fillna(
        {"n_blocks": 1}
    )
    clusters = stored(
        cluster_tiles(
            with_block_counts.withColumn(
                "tile", explode(_assign_blocks("n_blocks", is_hub))
            )
        )
    )

    if not large_groups.isEmpty():
        large_group_members = stored(members.join(large_groups, "group"))
        outside_hub_cluster = large_group_members.join(
            clusters, ["group", "id"]
        ).filter(col("root") != col("hub"))
        unmatched = stored(outside_hub_cluster.select(*large_group_members.columns))
        unmatched_block_counts = stored(
            unmatched.groupBy("group").agg(n_blocks.alias("n_parties"))
        )

        def assign_tiles(
            df: DataFrame, to_all_unmatched_blocks: Column, to_all_group_blocks: Column
        ) -> DataFrame:
            return (
                df.join(unmatched_block_counts, "group")
                .withColumn(
                    "party",
                    explode(_assign_blocks("n_parties", to_all_unmatched_blocks)),
                )
                .withColumn(
                    "block", explode(_assign_blocks("n_blocks", to_all_group_blocks))
                )
                .withColumn("tile", col("party") * col("n_blocks") + col("block"))
            )

        # Pair each block of unmatched members (the "party" column) with every block of its group.
        assignments = assign_tiles(unmatched, lit(False), lit(True)).union(
            assign_tiles(large_group_members, lit(True), is_hub)
        )
        clusters = clusters.union(cluster_tiles(assignments.distinct()))
    return clusters.filter(col("size") > 1).select("root", "id").distinct()


def _assign_blocks(count_column: str, replicate: Column) -> Column:
    """Return an array of the member's hash-assigned block, or of all blocks if ``replicate``."""
    hash_block = array(pmod(xxhash64("id"), col(count_column)))
    return when(replicate, sequence(lit(0), col(count_column) - 1)).otherwise(
        hash_block
    )


def _flood_fill_clusters(
    tile: pa.Table, link_test_factory: Callable[[Sequence[bytes]], LinkTest]
) -> pa.Table:
    """Assign each member of a tile to a cluster, comparing only against unvisited members."""
    ids = tile["id"].to_numpy()
    is_linked = link_test_factory(to_objects(tile["payload"]))
    roots = np.arange(len(ids))
    unvisited = np.lexsort((ids, -tile["centrality"].to_numpy()))
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            linked_mask = is_linked(frontier.pop(), unvisited)
            roots[unvisited[linked_mask]] = root
            frontier.extend(unvisited[linked_mask])
            unvisited = unvisited[~linked_mask]
    sizes = np.bincount(roots)[roots]
    return pa.table(
        {"group": tile["group"], "id": ids, "root": ids[roots], "size": sizes}
    )
