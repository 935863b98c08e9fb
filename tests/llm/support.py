"""Small synthetic corpora for testing the text operators."""

import random

from tests.support import create_df

DOCUMENTS_SCHEMA = {"doc_id": "bigint", "text": "string"}

# Names that operators use for temporary or output columns, plus one that needs quoting.
CLASHING_NAMES = (
    "id",
    "count",
    "text_hash",
    "_key_doc_id",
    "_record",
    "_digest",
    "_ticket",
    "whole_row",
    "a.b c",
)


def documents(spark, texts):
    """Create a documents DataFrame from texts (numbered from 0) or ``(doc_id, text)`` tuples."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def with_clashing_columns(df, *extra_names):
    """Add the ``CLASHING_NAMES`` and ``extra_names`` columns, each with its name as its value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in (*CLASHING_NAMES, *extra_names))
    )


def assert_clashing_columns_preserved(rows):
    assert rows and all(row[name] == name for row in rows for name in CLASHING_NAMES)


def random_words(count, seed):
    """Generate random alphabetic words. Duplicates are possible but rare."""
    rng = random.Random(seed)
    return ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=7)) for _ in range(count)]


def random_text(count, seed):
    return " ".join(random_words(count, seed))


def rows_by_id(df, key="doc_id"):
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key
