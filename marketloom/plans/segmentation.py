"""Assign every buyer an RFM segment and publish the result for marketing and the dashboard."""

from pyspark.sql import DataFrame

from marketloom.operators.keys import IntegrityError
from marketloom.rfm.metrics import FACT_COLUMNS, CUSTOMER_KEY
from marketloom.rfm.scoring import segment_buyers
from marketloom.sources.store import TableStore
from marketloom.warehouse.star import FACT_TABLE, Star

SEGMENT_TABLE = "dim_customer_rfm"
SEGMENT_EXPORT = "customer_rfm"


def run_segmentation(star: Star, store: TableStore) -> DataFrame:
    """Overwrite ``dim_customer_rfm`` and the ``customer_rfm.csv`` export, and return the table."""
    star.require(FACT_TABLE, "order_id", *FACT_COLUMNS)
    star.require("dim_customer", "customer_id", CUSTOMER_KEY)
    segmented = segment_buyers(star)
    written_count = store.write(SEGMENT_TABLE, segmented)
    stored = store.read(SEGMENT_TABLE, dict(segmented.dtypes))
    actual_count = stored.count()
    if actual_count != written_count:
        raise IntegrityError(
            f"{SEGMENT_TABLE} holds {actual_count} rows after writing {written_count}"
        )
    store.export_csv(SEGMENT_EXPORT, stored)
    return stored
