"""A two-level index from URLs to the byte ranges of their WARC records.

Captures are range-partitioned and sorted by :func:`~marketloom.llm.urls.sort_key`. Each task
writes its key range as one segment: compressed blocks of captures, followed by a sparse
directory with the first and last key of each block. A lookup binary-searches the segment list,
then the segment's directory, and reads only the blocks that may contain its key.

Only the segment list, which has one row per write task, is collected to the driver.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    explode,
    lit,
    make_valid_utf8,
    regexp_replace,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketloom.functions.columns import alias_columns
from marketloom.llm.member_files import MemberReader, MemberWriter
from marketloom.llm.urls import sort_key
from marketloom.llm.warc import CAPTURE_SCHEMA, to_record_batch
from marketloom.sources import files

# Each segment list row points to a directory, and each directory entry points to a block.
_POINTER_SCHEMA = pa.schema(
    {
        "first_key": pa.string(),
        "last_key": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_COMPRESSION_LEVEL = 6
_CAPTURES_PER_BATCH = 10_000
_MAX_UNICODE_CHAR = chr(0x10FFFF)


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in ``folder`` and reusable across Spark sessions."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls, captures: DataFrame, folder: str, *, block_size: int = 1000
    ) -> "CaptureIndex":
        """Index rows of ``url, page_id, file, offset, length`` in a folder with no existing index.

        Every row is indexed; null URLs get an empty key. Captures of the same URL are ordered by
        file and offset, and may span any number of blocks and segments.
        """
        index = cls(captures.sparkSession, folder)
        blocks_folder = index._path("blocks")

        def write_segment(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            entries = (
                entry for batch in batches for entry in zip(*batch.to_pydict().values())
            )
            with MemberWriter(blocks_folder, ".json.gz", _COMPRESSION_LEVEL) as writer:
                directory = []
                while block := list(islice(entries, block_size)):
                    location = writer.append(json.dumps(block).encode())
                    directory.append((block[0][0], block[-1][0], *location))
                if directory:
                    location = writer.append(json.dumps(directory).encode())
                    yield to_record_batch(
                        [(directory[0][0], directory[-1][1], *location)],
                        _POINTER_SCHEMA,
                    )

        (
            captures.select(sort_key(col("url")).alias("key"), *CAPTURE_SCHEMA.names)
            .repartitionByRange("key", "file", "offset")
            .sortWithinPartitions("key", "file", "offset")
            .mapInArrow(write_segment, from_arrow_schema(_POINTER_SCHEMA))
            .write.parquet(index._path("segments"))
        )
        return index

    def lookup(self, urls: DataFrame) -> DataFrame:
        """Return each capture matching the ``url`` column once, ignoring scheme and fragment."""
        key = sort_key(make_valid_utf8("url"))
        return self._between(urls.select(*alias_columns(low=key, high=key)))

    def lookup_domains(self, domains: DataFrame) -> DataFrame:
        """Return all captures for each distinct ``domain``, including its subdomains."""
        key = sort_key(concat(lit("://"), "domain"))
        # In a key, the domain is followed by its path, its port or a subdomain.
        prefixes = array(
            *(regexp_replace(key, r"\)$", delimiter) for delimiter in "):,")
        )
        lower_bounds = domains.dropna(subset="domain").select(
            explode(prefixes).alias("low")
        )
        return self._between(
            lower_bounds.withColumn("high", concat("low", lit(_MAX_UNICODE_CHAR)))
        )

    def _between(self, ranges: DataFrame) -> DataFrame:
        """Return the captures in each distinct key range, from ``low`` to ``high`` inclusive."""
        segments_df = self.spark.read.schema(
            from_arrow_schema(_POINTER_SCHEMA)
        ).parquet(self._path("segments"))
        segments = self.spark.sparkContext.broadcast(
            sorted(map(tuple, segments_df.collect()))
        )
        blocks_folder = self._path("blocks")

        @arrow_udf("array<int>")
        def find_segments(lower_bounds: pa.Array, upper_bounds: pa.Array) -> pa.Array:
            bounds = zip(lower_bounds.to_pylist(), upper_bounds.to_pylist())
            segment_ids = [
                list(_find_overlapping_pointers(segments.value, low, high))
                for low, high in bounds
            ]
            return pa.array(segment_ids, pa.list_(pa.int32()))

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            queries = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            with closing(MemberReader(blocks_folder)) as reader:
                matches = _search(reader, segments.value, queries)
                while captures := list(islice(matches, _CAPTURES_PER_BATCH)):
                    yield to_record_batch(captures, CAPTURE_SCHEMA)

        return (
            ranges.distinct()
            .select(
                explode(find_segments("low", "high")).alias("segment"), "low", "high"
            )
            .orderBy("segment", "low")
            .mapInArrow(search_partition, from_arrow_schema(CAPTURE_SCHEMA))
        )

    def _path(self, name: str) -> str:
        return files.join(files.qualified_path(self.spark, self.folder), name)


def _search(
    reader: MemberReader,
    segments: Sequence[tuple],
    queries: Iterator[tuple[int, str, str]],
) -> Iterator[tuple]:
    """Yield the captures matching each range query.

    Queries arrive sorted, so a small LRU cache avoids reading a block more than once.
    """

    @lru_cache(maxsize=4)
    def load(file: str, offset: int, length: int) -> list[list]:
        return json.loads(reader.read(file, offset, length))

    for segment_id, low, high in queries:
        directory = load(*segments[segment_id][2:])
        for block_id in _find_overlapping_pointers(directory, low, high):
            block = load(*directory[block_id][2:])
            start = bisect_left(block, low, key=itemgetter(0))
            end = bisect_right(block, high, key=itemgetter(0))
            yield from (tuple(capture) for _, *capture in block[start:end])


def _find_overlapping_pointers(
    pointers: Sequence[Sequence], low: str, high: str
) -> range:
    """Return the indices of the sorted pointers whose key ranges overlap ``[low, high]``."""
    return range(
        bisect_left(pointers, low, key=itemgetter(1)),
        bisect_right(pointers, high, key=itemgetter(0)),
    )
