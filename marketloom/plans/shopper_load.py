"""Prepare the shopper table and store it for the shopper reports."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from marketloom.operators.cleaning import check_columns_equal, replace_nan_with_null
from marketloom.shoppers.preparation import prepare, standardize
from marketloom.sources.store import TableStore

logger = logging.getLogger(__name__)

SHOPPER_TABLE = "shoppers"


def load_shoppers(raw: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite the shopper table, log data quality metrics, and return the stored table."""
    shoppers = standardize(raw)
    logger.info("missing values before filling: %s", _count_missing_values(shoppers))
    comparison = check_columns_equal(
        shoppers, "discount_applied", "promo_code_used"
    ).first()
    logger.info(
        "promo code and discount differ in %d of %d rows",
        comparison.n_different,
        comparison.n_rows,
    )
    stored = store.snapshot(SHOPPER_TABLE, prepare(shoppers))
    logger.info("missing values after filling: %s", _count_missing_values(stored))
    return stored


def _count_missing_values(df: DataFrame) -> dict[str, int]:
    counts = (count_if(col(name).isNull()).alias(name) for name in df.columns)
    return {
        name: n
        for name, n in replace_nan_with_null(df).agg(*counts).first().asDict().items()
        if n
    }
