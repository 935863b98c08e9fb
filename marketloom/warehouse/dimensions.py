"""The five dimension tables, each using its natural key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_format,
    dayofmonth,
    grouping,
    lit,
    month,
    quarter,
    weekday,
    when,
    year,
)

from marketloom.functions.columns import alias_columns
from marketloom.functions.orders import purchase_date
from marketloom.operators.calendar import build_date_spine
from marketloom.operators.cleaning import replace_nan_with_null
from marketloom.operators.statistics import most_frequent
from marketloom.schemas import CUSTOMERS, DIM_PRODUCT, SELLERS, conform_to_schema

UNKNOWN_CATEGORY = "unknown"
ZIP = "geolocation_zip_code_prefix"


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Return one row per ``customer_id``, an ID issued per order, unlike ``customer_unique_id``."""
    return conform_to_schema(customers, CUSTOMERS)


def seller_dimension(sellers: DataFrame) -> DataFrame:
    """Return one row per seller."""
    return conform_to_schema(sellers, SELLERS)


def product_dimension(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Return one row per product, with its volume and English category ('unknown' if missing)."""
    category_col = "product_category_name_english"
    volume = (
        col("product_length_cm") * col("product_height_cm") * col("product_width_cm")
    )
    enriched_df = replace_nan_with_null(products).join(
        translation, "product_category_name", "left"
    )
    derived_cols = {
        category_col: coalesce(category_col, lit(UNKNOWN_CATEGORY)),
        "product_name_length": col("product_name_lenght"),
        "product_description_length": col("product_description_lenght"),
        "product_volume_cm3": volume,
    }
    return conform_to_schema(enriched_df.withColumns(derived_cols), DIM_PRODUCT)


def date_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per day from the first purchase to the last, including days without orders."""
    return with_date_parts(build_date_spine(orders, purchase_date(), "date_id"))


def with_date_parts(dates: DataFrame) -> DataFrame:
    """Derive the date dimension columns from ``date_id``."""
    return dates.select(
        "date_id",
        *alias_columns(
            day=dayofmonth("date_id"),
            month=month("date_id"),
            quarter=quarter("date_id"),
            year=year("date_id"),
            day_of_week=date_format("date_id", "EEEE"),
            is_weekend=weekday("date_id") >= 5,
            month_name=date_format("date_id", "MMMM"),
        ),
    )


def geolocation_dimension(geolocation: DataFrame) -> DataFrame:
    """Return the centroid, most frequent city and state, and ``n_points`` for each zip prefix.

    A single scan counts the points per prefix, city and state. Only those aggregates are shuffled,
    regardless of how many points a prefix has.
    """
    city = "geolocation_city"
    state = "geolocation_state"
    coordinates = ("geolocation_lat", "geolocation_lng")
    point_stats = (
        _filter_valid_geolocation(geolocation)
        .groupingSets([[ZIP], [ZIP, city], [ZIP, state]], ZIP, city, state)
        .agg(
            (grouping(city) + grouping(state) == 2).alias("whole_prefix"),
            count("*").alias("n"),
            *(avg(name).alias(name) for name in coordinates),
        )
    )
    return point_stats.groupBy(ZIP).agg(
        *(
            F.max(when(col("whole_prefix"), col(name))).alias(name)
            for name in coordinates
        ),
        most_frequent(city, "n").alias(city),
        most_frequent(state, "n").alias(state),
        F.max("n").alias("n_points"),
    )


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Return the mean latitude and longitude for each zip prefix."""
    return (
        _filter_valid_geolocation(geolocation)
        .groupBy(ZIP)
        .agg(
            *(avg(name).alias(name) for name in ("geolocation_lat", "geolocation_lng"))
        )
    )


def _filter_valid_geolocation(geolocation: DataFrame) -> DataFrame:
    return replace_nan_with_null(geolocation).filter(col(ZIP).isNotNull())
