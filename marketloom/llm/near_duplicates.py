"""Near-duplicate detection with MinHash LSH, exact Jaccard verification and connected components.

1. Convert each text to a set of word shingles and a MinHash signature. Documents with identical
   shingle sets are deduplicated to one representative for the remaining steps.
2. Bucket representatives whose signatures match on a whole band. Buckets too large for one task
   are regrouped by their members' rarest shingles (prefix filtering), which loses no matches.
3. Compare full signatures within each bucket to prune clearly dissimilar candidates.
4. Verify the remaining candidates on their full shingle sets, so there are no false positives.
5. Compute connected components of the matches with the large-star/small-star algorithm.

Steps 3 and 4 emit a row per document, never a row per pair; see :mod:`.clusters`.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from marketloom.functions.columns import alias_columns
from marketloom.llm.clusters import LinkTest, linked_clusters
from marketloom.llm.components import connected_components
from marketloom.llm.frames import stored, stores_only_its_result, text_bytes
from marketloom.llm.words import hash_windows, runs, seeded_keys, split_words

# MinHash values are truncated to 16 bits, so distinct values collide with probability 1/65,536.
_MINHASH_DTYPE = np.dtype("<u2")
# Signatures pass if their similarity is at most this many standard deviations below the threshold.
_TOLERANCE = 5
# Hash shingles in batches of this size to stay within the CPU cache.
_SHINGLES_PER_BATCH = 512

# Block capacity for large groups, measured in signatures or in shingles plus per-document overhead.
SIGNATURES_PER_BLOCK = 1024
_SHINGLES_PER_SIGNATURE = 512


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Words are split on ASCII whitespace, with A-Z lowercased. A text's shingle set is its distinct
    n-grams of ``shingle_words`` words; a shorter text forms a single shingle. Two texts match if
    the Jaccard similarity of their shingle sets is at least ``threshold``.

    With the default bands and a threshold of 0.8 or more, the false negative rate is below 1 in
    100,000 for a pair exactly at the threshold, and far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    seed: int = 0

    @property
    def n_hashes(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_size

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, so that a pair exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shingle_sets(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield each text's shingle set as sorted 64-bit hashes."""
        words = split_words([text.lower() for text in texts])
        hashes = words.hashes()
        shingles = hash_windows(hashes, self.shingle_words)
        for start, end in zip(words.bounds, words.bounds[1:]):
            if end - start >= self.shingle_words:
                sorted_shingles = np.sort(
                    shingles[start : end - self.shingle_words + 1]
                )
                yield sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            else:
                yield hash_windows(hashes[start:end], max(end - start, 1))

    def signatures(self, sets: Sequence[np.ndarray]) -> Iterator[bytes]:
        """Yield each set's MinHash signature, using multiply-add-shift universal hashing."""
        multipliers, offsets = seeded_keys(self.seed, 2 * self.n_hashes).reshape(
            2, -1, 1
        )
        for shingles in sets:
            keys = shingles & np.uint64(0xFFFFFFFF)
            min_hashes = np.full(self.n_hashes, np.iinfo(np.uint64).max)
            for start in range(0, len(keys), _SHINGLES_PER_BATCH):
                hashed = multipliers * keys[start : start + _SHINGLES_PER_BATCH]
                hashed += offsets
                np.minimum(min_hashes, hashed.min(axis=1), out=min_hashes)
            yield (min_hashes >> np.uint64(32)).astype(_MINHASH_DTYPE).tobytes()

    def may_link(self, signatures: Sequence[bytes]) -> LinkTest:
        """Return a predicate that checks if signatures agree enough to be a possible match."""
        matrix = np.frombuffer(b"".join(signatures), _MINHASH_DTYPE).reshape(
            -1, self.n_hashes
        )
        expected = self.n_hashes * self.threshold
        min_matches = (
            expected - _TOLERANCE * math.sqrt(expected * (1 - self.threshold)) - 1
        )
        return (
            lambda i, candidates: (matrix[candidates] == matrix[i]).sum(axis=1)
            >= min_matches
        )

    def does_link(self, texts: Sequence[bytes]) -> LinkTest:
        """Return an exact Jaccard threshold predicate, backed by bitsets of the shared shingles."""
        sets = list(self.shingle_sets(texts))
        sizes = np.array([len(shingles) for shingles in sets])
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        row = np.repeat(np.arange(len(sets)), sizes)[is_shared]
        column = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
        bitsets = np.zeros((len(sets), column.max(initial=0) // 64 + 1), np.uint64)
        np.add.at(
            bitsets,
            (row, column // 64),
            np.uint64(1) << (column % 64).astype(np.uint64),
        )
        threshold = self.exact_threshold

        def meets_threshold(i: int, candidates: np.ndarray) -> np.ndarray:
            overlap = np.bitwise_count(bitsets[candidates] & bitsets[i]).sum(
                axis=1, dtype=np.int64
            )
            union = sizes[candidates] + sizes[i] - overlap
            return overlap * threshold.denominator >= union * threshold.numerator

        return meets_threshold


@stores_only_its_result
def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    block_size: int = SIGNATURES_PER_BLOCK,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id, n_shingles, component_id, kept`` per input row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    marked ``kept``. ``block_size`` limits how many documents a task compares at once; it does not
    affect the result.

    A text that is null or has no words has no shingles and matches nothing. A row with a null
    ``doc_id`` also matches nothing and is kept with a null component. Rows that share a ``doc_id``
    are treated as one document with the matches of all its texts. Other columns are dropped.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), text_bytes().alias("payload")
    )
    signatures = stored(_compute_signatures(texts, minhash))
    valid_signatures = signatures.filter(
        col("id").isNotNull() & (col("n_shingles") > 0)
    )
    representatives = stored(
        valid_signatures.groupBy("fingerprint", "n_shingles", "signature").agg(
            F.min("id").alias("id")
        )
    )
    exact_matches = valid_signatures.join(
        representatives.select("fingerprint", col("id").alias("root")), "fingerprint"
    )

    bucket_members = stored(_find_candidate_buckets(representatives, minhash))
    # A cluster's original document is in the most and largest buckets, so it makes the best hub.
    doc_stats = stored(
        bucket_members.groupBy("id").agg(
            *alias_columns(
                centrality=F.sum("size"),
                size=F.max("size"),
                n_shingles=F.max("n_shingles"),
            )
        )
    )
    is_oversized = col("size") > block_size
    candidates = bucket_members.filter(~is_oversized).select("group", "id")
    oversized_members = stored(
        doc_stats.filter(is_oversized).select("id", "centrality")
    )
    if not oversized_members.isEmpty():
        regrouped = _group_by_rarest_shingles(
            texts.join(oversized_members, "id").distinct(), minhash, block_size
        )
        candidates = candidates.union(regrouped)
    candidate_clusters = linked_clusters(
        stored(
            candidates.distinct().join(doc_stats, "id").withColumn("weight", lit(1))
        ),
        representatives.select("id", col("signature").alias("payload")),
        minhash.may_link,
        block_size,
    )
    filtered_candidates = stored(
        candidate_clusters.toDF("group", "id")
        .join(doc_stats, "id")
        .withColumn("weight", col("n_shingles") + _SHINGLES_PER_SIGNATURE)
    )
    verified_edges = linked_clusters(
        filtered_candidates,
        stored(texts.join(filtered_candidates, "id", "left_semi")).distinct(),
        minhash.does_link,
        block_size * _SHINGLES_PER_SIGNATURE,
    )

    components = connected_components(
        verified_edges.union(exact_matches.select("root", "id"))
    )
    component_id = coalesce("component", "id")
    return signatures.join(components, col("id") == col("node"), "left").select(
        col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows of ``docs`` that :func:`near_duplicate_groups` keeps, with all columns."""
    groups = near_duplicate_groups(docs, minhash)
    duplicate_ids = stored(groups.filter(~col("kept")).select("doc_id"))
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, payloads in runs(batch["payload"]):
                sets = list(minhash.shingle_sets(payloads))
                yield pa.record_batch(
                    {
                        "id": batch["id"].slice(offset, len(payloads)),
                        "n_shingles": [len(shingles) for shingles in sets],
                        "fingerprint": [
                            xxhash.xxh3_128_digest(shingles) for shingles in sets
                        ],
                        "signature": list(minhash.signatures(sets)),
                    }
                )

    return texts.mapInArrow(
        hash_batches, "id long, n_shingles long, fingerprint binary, signature binary"
    )


def _find_candidate_buckets(representatives: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one row per member of each LSH bucket whose ``size`` is at least two.

    ``group`` is a hash of the bucket's members, so a pair that collides in many bands is one group.
    """
    width = minhash.band_size * _MINHASH_DTYPE.itemsize
    banded = representatives.select(
        "*", explode(sequence(lit(0), lit(minhash.bands - 1))).alias("band")
    ).select(
        "id",
        "n_shingles",
        xxhash64("band", substring("signature", col("band") * width + 1, width)).alias(
            "key"
        ),
    )
    buckets = banded.groupBy("key").agg(
        *alias_columns(size=count("*"), group=bit_xor(xxhash64("id")))
    )
    return banded.join(stored(buckets.filter(col("size") > 1)), "key").drop("key")


@stores_only_its_result
def _group_by_rarest_shingles(
    crowd: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return ``group, id`` rows such that any two matching documents in ``crowd`` share a group.

    Uses prefix filtering: at most ``1 - threshold`` of a document's shingles can be missing from a
    match. With shingles sorted rarest first, matching documents must therefore share one in the
    prefix just longer than that fraction. Documents that have only a frequent passage in common
    share no prefix shingle and are separated here.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, payloads in runs(batch["payload"]):
                sets = pa.array(
                    [hashes.view(np.int64) for hashes in minhash.shingle_sets(payloads)]
                )
                rows = batch.slice(offset, len(payloads)).drop_columns("payload")
                yield rows.append_column("set", sets)

    shingle_sets = stored(
        crowd.select(
            "id", "centrality", xxhash64("payload").alias("text_hash"), "payload"
        )
        .mapInArrow(
            shingle_batches, "id long, centrality long, text_hash long, set array<long>"
        )
        .withColumn("n_shingles", size("set").cast("long"))
    )
    shingles = shingle_sets.withColumn("shingle", explode("set")).drop("set")
    doc_freqs = shingles.groupBy("shingle").agg(count("*").alias("n_holders"))

    # Shingles unique to one document sort first and cannot match, so they are only counted.
    rarest_first = Window.partitionBy("id", "text_hash").orderBy("n_holders", "shingle")
    suffix_length = count("*").over(
        rarest_first.rowsBetween(0, Window.unboundedFollowing)
    )
    threshold = minhash.exact_threshold
    prefixes = stored(
        shingles.join(stored(doc_freqs.filter(col("n_holders") > 1)), "shingle")
        .withColumn("from_here", suffix_length)
        .filter(
            col("from_here") * threshold.denominator
            >= col("n_shingles") * threshold.numerator
        )
        .select("id", "centrality", "shingle")
    )

    # A large cluster shares many shingles. Keying those groups by hub id merges them into one.
    hub_id = min_by("id", struct(-col("centrality"), "id"))
    group_id = when(count("*") > block_size, hub_id).otherwise(bit_xor(xxhash64("id")))
    groups = prefixes.groupBy("shingle").agg(
        *alias_columns(size=count("*"), group=group_id)
    )
    return prefixes.join(stored(groups.filter(col("size") > 1)), "shingle").select(
        "group", "id"
    )
