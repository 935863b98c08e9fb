"""Parse headerless CSV records stored in a string column, one record per row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_csv

from marketloom.functions.text import normalize_null_strings, strip
from marketloom.schemas import ORDER_REVIEWS, ORDERS, Schema, to_ddl
from marketloom.sources.csv_files import ParsedRecords, cast_field
from marketloom.sources.csv_splitting import DIALECT, Dialect
from marketloom.sources.store import TableStore

RECORD_SCHEMAS = {"orders": ORDERS, "order_reviews": ORDER_REVIEWS}


def parse_records(records: DataFrame, schema: Schema) -> ParsedRecords:
    """Parse ``csv_text`` into the columns of ``schema``, keeping ``record_id``.

    Records with too many fields are rejected because the extra field cannot be identified.
    Missing trailing fields, null sentinel strings and values that fail to cast become null.
    """
    counted_df = records.withColumn("n_fields", Dialect().n_fields(col("csv_text")))
    is_valid = col("n_fields") <= len(schema)

    fields = from_csv("csv_text", to_ddl(dict.fromkeys(schema, "string")), DIALECT)
    accepted_df = (
        counted_df.filter(is_valid)
        .select("record_id", fields.alias("fields"))
        .select("record_id", "fields.*")
        .withColumns({name: strip(normalize_null_strings(name)) for name in schema})
        .withColumns(
            {name: cast_field(col(name), dtype) for name, dtype in schema.items()}
        )
    )
    return ParsedRecords(accepted_df, counted_df.filter(~is_valid))


def ingest_records(
    records: DataFrame, source_name: str, store: TableStore
) -> DataFrame:
    """Write a source's accepted rows to ``<source>`` and rejected rows to ``<source>_rejected``."""
    source_df = records.filter(col("source_name") == source_name)
    parsed = parse_records(source_df, RECORD_SCHEMAS[source_name])
    store.write(f"{source_name}_rejected", parsed.rejected)
    return store.snapshot(source_name, parsed.accepted)
