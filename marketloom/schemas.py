"""Column names and data types for the raw tables and the star schema."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

MONEY = "decimal(18,2)"
TIMESTAMP = "timestamp_ntz"

CUSTOMERS = {
    "customer_id": "string",
    "customer_unique_id": "string",
    "customer_zip_code_prefix": "string",
    "customer_city": "string",
    "customer_state": "string",
}
ORDERS = {
    "order_id": "string",
    "customer_id": "string",
    "order_status": "string",
    "order_purchase_timestamp": TIMESTAMP,
    "order_delivered_customer_date": TIMESTAMP,
    "order_estimated_delivery_date": TIMESTAMP,
}
ORDER_ITEMS = {
    "order_id": "string",
    "order_item_id": "int",
    "product_id": "string",
    "seller_id": "string",
    "price": MONEY,
    "freight_value": MONEY,
}
ORDER_PAYMENTS = {
    "order_id": "string",
    "payment_type": "string",
    "payment_installments": "int",
    "payment_value": MONEY,
}
ORDER_REVIEWS = {
    "order_id": "string",
    "review_score": "int",
    "review_comment_message": "string",
    "review_creation_date": TIMESTAMP,
    "review_answer_timestamp": TIMESTAMP,
}
# "lenght" is how the source system spells it; the product dimension corrects it.
PRODUCTS = {
    "product_id": "string",
    "product_category_name": "string",
    "product_name_lenght": "int",
    "product_description_lenght": "int",
    "product_photos_qty": "int",
    "product_weight_g": "double",
    "product_length_cm": "double",
    "product_height_cm": "double",
    "product_width_cm": "double",
}
SELLERS = {
    "seller_id": "string",
    "seller_zip_code_prefix": "string",
    "seller_city": "string",
    "seller_state": "string",
}
GEOLOCATION = {
    "geolocation_zip_code_prefix": "string",
    "geolocation_lat": "double",
    "geolocation_lng": "double",
    "geolocation_city": "string",
    "geolocation_state": "string",
}
CATEGORY_TRANSLATION = {
    "product_category_name": "string",
    "product_category_name_english": "string",
}
ORDER_UPDATES = {"update_id": "bigint", "updated_at": TIMESTAMP, **ORDERS}
CSV_RECORDS = {"record_id": "bigint", "source_name": "string", "csv_text": "string"}
SHOPPERS = {
    "customer_id": "bigint",
    "age": "int",
    "gender": "string",
    "item_purchased": "string",
    "category": "string",
    "purchase_amount_usd": MONEY,
    "review_rating": "double",
    "subscription_status": "string",
    "shipping_type": "string",
    "discount_applied": "string",
    "promo_code_used": "string",
    "previous_purchases": "int",
    "frequency_of_purchases": "string",
}

MARKETPLACE_TABLES: Mapping[str, Schema] = {
    "customers": CUSTOMERS,
    "market_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "geolocation": GEOLOCATION,
    "category_translation": CATEGORY_TRANSLATION,
}
RAW_TABLES: Mapping[str, Schema] = {
    **MARKETPLACE_TABLES,
    "order_updates": ORDER_UPDATES,
    "csv_records": CSV_RECORDS,
    "shoppers": SHOPPERS,
}

DIM_PRODUCT = {
    "product_id": "string",
    "product_category_name_english": "string",
    "product_name_length": "int",
    "product_description_length": "int",
    "product_photos_qty": "int",
    "product_weight_g": "double",
    "product_length_cm": "double",
    "product_height_cm": "double",
    "product_width_cm": "double",
    "product_volume_cm3": "double",
}
DIM_DATE = {
    "date_id": "date",
    "day": "int",
    "month": "int",
    "quarter": "int",
    "year": "int",
    "day_of_week": "string",
    "is_weekend": "boolean",
    "month_name": "string",
}
FACT_ORDER_ITEM = {
    "order_id": "string",
    "order_item_id": "int",
    "customer_id": "string",
    "product_id": "string",
    "seller_id": "string",
    "date_id": "date",
    "price": MONEY,
    "freight_value": MONEY,
    "payment_value": MONEY,
    "payment_type": "string",
    "payment_installments": "int",
    "review_score": "int",
    "order_status": "string",
    "delivered_customer_date": "date",
    "order_estimated_delivery_date": "date",
}
LINE_KEY = ("order_id", "order_item_id")

FACT_PAYMENTS = {
    "order_id": "string",
    "customer_id": "string",
    "date_id": "date",
    "order_status": "string",
    "payment_type": "string",
    "payment_installments": "int",
    "payment_value": MONEY,
}

DIMENSIONS: Mapping[str, Schema] = {
    "dim_customer": CUSTOMERS,
    "dim_product": DIM_PRODUCT,
    "dim_seller": SELLERS,
    "dim_date": DIM_DATE,
    "dim_geolocation": {**GEOLOCATION, "n_points": "bigint"},
}
STAR_TABLES: Mapping[str, Schema] = {**DIMENSIONS, "fact_order_item": FACT_ORDER_ITEM}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``KeyError`` listing any ``columns`` missing from ``df``."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise KeyError(f"missing columns {missing}; the table has {df.columns}")


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the columns in ``schema``, in order, and cast them to the declared types."""
    require_columns(df, schema)
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    )
