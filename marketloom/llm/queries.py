"""Queries that run each operator with preset parameters on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Queries process whole tables and return reports
of ids, decisions and checksums instead of the texts, token ids and payloads the operators return.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    size,
    sort_array,
)

from marketloom.llm import chat, packing, quality, url_filter, warc
from marketloom.llm.capture_index import CaptureIndex
from marketloom.llm.decontamination import flag_contaminated
from marketloom.llm.frames import text_bytes
from marketloom.llm.license_texts import MENTIONS, NOTICES
from marketloom.llm.licenses import scan_licenses
from marketloom.llm.line_templates import drop_template_lines
from marketloom.llm.near_duplicates import MinHash, near_duplicate_groups
from marketloom.llm.segmentation import count_words
from marketloom.llm.sharding import assign_shards
from marketloom.operators.frames import literal_rows
from marketloom.sources import files
from marketloom.sources.raw import table_path
from marketloom.sources.scratch import create_scratch_folder

N_SHARDS = 40
# Per-record overhead of the shard format.
RECORD_OVERHEAD_BYTES = 16

SEQUENCE_LENGTH = 2048
# Documents that fit in a sequence are split only if the mean fill ratio would fall below this.
MIN_FILL = 0.98
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
CHAT_RANKS = "byte_bpe_50k.tiktoken"

# The licence report counts and locates every occurrence of these phrases.
BASE_PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how each document leaks benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "item_ids", "coverage", "reparameterised"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot.

    ``law`` names the balancing strategy: equal row counts per shard. Adding a shard redistributes
    all rows, so ``grown_shard`` is left null.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return assign_shards(docs, N_SHARDS).select(
        "doc_id",
        (length(text_bytes()).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def tokenize_and_chunk(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise ``docs`` and split the token ids into chunks that fit in a sequence."""
    path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return packing.chunk_documents(
        docs, path, end_id=END_OF_DOCUMENT, capacity=SEQUENCE_LENGTH, by_word=True
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequences and return each chunk's position, ``ids`` and checksum."""
    chunks = tokenize_and_chunk(docs, tokenizer_dir)
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        chunks, capacity=SEQUENCE_LENGTH, min_fill=MIN_FILL
    ).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the training sequence and offset of each document chunk."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence labels and the count and positions of base phrase matches.

    ``score`` is the highest coverage of any template, or 0 if none matched.
    """
    docs = read_table(spark, data_dir, "documents")
    scanned = scan_licenses(docs, (*BASE_PHRASES, *MENTIONS, *NOTICES))
    spans = col("license_spans")
    base_spans = F.filter(
        spans, lambda span: span["verbatim"] & (span["template"] < len(BASE_PHRASES))
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(array_max(spans["coverage"]), lit(0.0)).alias("score"),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove recurring template lines from each document and report which were dropped."""
    cleaned = drop_template_lines(read_table(spark, data_dir, "documents"))
    return cleaned.withColumn("n_dropped_lines", size("dropped_lines").cast("long"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``docs`` with a quality model fitted on the full corpus versus its trusted subset."""
    model = quality.fit_ratio_model(
        docs, quality.select_trusted_documents(docs, labels)
    )
    return quality.score_quality(docs, model)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, likelihood ratio and filter decision."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_documents(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group at a Jaccard similarity threshold of 0.85."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(threshold=0.85)
    )


def chat_audit(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Round-trip conversations through token ids and return digests of the decoded content."""
    ranks_path = resolve_tokenizer_path(CHAT_RANKS, tokenizer_dir)
    examples = chat.format_conversations(turns, ranks_path)
    return chat.conversation_digests(chat.decode_examples(examples, ranks_path))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive and index all pages, then look up each by URL and return its WARC record metadata."""
    pages = read_table(spark, data_dir, "pages")
    root_dir = output_dir or create_scratch_folder(spark)
    archive_dir = files.join(root_dir, "archives")
    index = CaptureIndex.build(
        warc.write_archives(pages, archive_dir), files.join(root_dir, "index")
    )
    return warc.read_records(index.lookup(pages), archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL using :data:`URL_RULES`, falling back to a model fitted on the pages.

    The vocabulary comes from the page text, and the labels from hosts that contain a spam word.
    """
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select(url_filter.extract_visible_text(col("html")).alias("text"))
    tokenized = url_filter.tokenize_urls(
        pages, count_words(texts, url_filter.SPAM_WORDS)
    )
    model = url_filter.fit_url_model(url_filter.label_by_seed_words(tokenized))
    rules = literal_rows(
        spark, URL_RULES, dict.fromkeys(("host", "path", "verdict"), "string")
    )
    return url_filter.classify_urls(pages, tokenized, rules, model).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "block_probability",
        array_join("host_words", " ").alias("host_words"),
    )
