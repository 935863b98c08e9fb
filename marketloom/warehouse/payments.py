"""The payment fact table: one row per payment, so amounts aggregate without double counting."""

from pyspark.sql import DataFrame

from marketloom.operators.keys import IntegrityError, lookup
from marketloom.schemas import FACT_PAYMENTS, ORDER_PAYMENTS, conform_to_schema
from marketloom.sources.raw import RawTables
from marketloom.sources.store import TableStore
from marketloom.warehouse.fact import order_headers
from marketloom.warehouse.star import create_view

PAYMENT_FACT = "fact_payments"


def load_payments(raw: RawTables, store: TableStore) -> DataFrame:
    """Overwrite ``fact_payments``, register a SQL view of the same name, and read it back.

    Every payment is retained and enriched with its order's customer, date and status if available.
    """
    payments = conform_to_schema(raw["order_payments"], ORDER_PAYMENTS)
    enriched_df = lookup(payments, order_headers(raw["market_orders"]), "order_id")
    stored_df = store.snapshot(
        PAYMENT_FACT, conform_to_schema(enriched_df, FACT_PAYMENTS)
    )
    actual_count = stored_df.count()
    expected_count = payments.count()
    if actual_count != expected_count:
        raise IntegrityError(
            f"{PAYMENT_FACT} holds {actual_count} rows for {expected_count} payments"
        )
    create_view(
        store.spark, PAYMENT_FACT, f"SELECT * FROM {store.sql_name(PAYMENT_FACT)}"
    )
    return stored_df
