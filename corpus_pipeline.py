"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every
stage except the last preserves the input columns, regardless of their names. Empty input produces
empty output at every stage, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from marketloom.llm.decontamination import flag_contaminated
from marketloom.llm.frames import filter_by_annotation
from marketloom.llm.line_templates import drop_shared_passages, drop_template_lines
from marketloom.llm.near_duplicates import MinHash, drop_near_duplicates
from marketloom.llm.quality import WORD
from marketloom.llm.queries import score_documents, pack_documents, read_table
from marketloom.operators.frames import unique_column_name
from marketloom.sources import files
from marketloom.sources.scratch import create_scratch_folder, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, very short, repetitive, or dissimilar to those labelled good.

    The filter depends only on the text, so duplicate rows are all kept or all dropped.
    """
    labels = read_table(spark, sf_dir, "labels")
    return filter_by_annotation(
        docs, lambda df: score_documents(df, labels), col("kept")
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines matching recurring templates, and drop documents this leaves without words.

    Each template is retained in the document with the smallest ``doc_id``, so one copy of a heavily
    duplicated article is preserved. Null and empty texts pass through unchanged. Duplicate rows
    count as one document.
    """
    dropped_column = unique_column_name(docs, "dropped_lines")
    cleaned = drop_template_lines(
        docs, passage_words=None, keep_first=True, dropped_column=dropped_column
    )
    return _drop_emptied_documents(cleaned, dropped_column)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest ``doc_id`` in each cluster.

    Documents match at 80% similarity on five-word shingles. Rows with no words or no id never
    match. Rows that share an id are all kept or all dropped.

    Lines over 50 words that the remaining documents still share are then kept only in the smallest
    ``doc_id``. Removing these lines earlier would prevent the near-duplicates from matching.
    """
    deduplicated = drop_near_duplicates(docs, MinHash(threshold=0.8, shingle_words=5))
    dropped_column = unique_column_name(docs, "dropped_lines")
    cleaned = drop_shared_passages(
        deduplicated, keep_first=True, dropped_column=dropped_column
    )
    return _drop_emptied_documents(cleaned, dropped_column)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, verbatim or with names and numbers changed.

    The filter depends only on the text; null and empty texts are kept.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return filter_by_annotation(
        docs, lambda df: flag_contaminated(df, benchmark), ~col("contaminated")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2,048-token sequence.

    All rows are packed, including duplicates. Null or empty text yields only the end-of-document id.
    """
    return pack_documents(docs)


def _drop_emptied_documents(cleaned: DataFrame, dropped_column: str) -> DataFrame:
    return cleaned.filter((size(dropped_column) == 0) | col("text").rlike(WORD)).drop(
        dropped_column
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage's output is written as Parquet to a new directory, ``<output_dir>/<stage>``, and read
    back for the next stage. By default, output goes under the session's checkpoint directory.
    """
    output_root = output_dir or create_scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = files.join(output_root, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
