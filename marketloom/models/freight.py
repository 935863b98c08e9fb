"""Linear regression of order line freight on weight, volume, price and shipping distance."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, greatest, lit, when

from marketloom.functions.numeric import is_finite
from marketloom.models.holdout import TEST_DAYS, is_recent
from marketloom.reports.delivery import with_shipping_distance
from marketloom.schemas import LINE_KEY
from marketloom.sources.scratch import materialize
from marketloom.warehouse.star import Star

FEATURES = ("product_weight_g", "product_volume_cm3", "distance_km", "price")

# A minimal ridge penalty keeps the fit solvable when features are constant or collinear.
_RIDGE_PENALTY = 1e-6


def build_shipment_features(star: Star, test_days: int = TEST_DAYS) -> DataFrame:
    """Build :data:`FEATURES` for order lines with a date and freight value; unknowns are null."""
    lines = star.fact(
        *LINE_KEY,
        "customer_id",
        "product_id",
        "seller_id",
        "date_id",
        "price",
        "freight_value",
    ).dropna(subset=["date_id", "freight_value"])
    for entity in ("customer", "product", "seller"):
        lines = lines.join(star.dimension(f"dim_{entity}"), f"{entity}_id", "left")
    date_col = col("date_id")
    return with_shipping_distance(lines, materialize(star.centroids())).select(
        *LINE_KEY,
        "freight_value",
        is_recent(date_col, star.dimension("dim_date"), test_days).alias("is_test"),
        *(
            when(is_finite(name), col(name)).cast("double").alias(name)
            for name in FEATURES
        ),
    )


def fit_freight(train_df: DataFrame) -> Column:
    """Fit the freight model and return its prediction as a column expression.

    Missing features are imputed with their training mean.
    """
    mean_freight, freight_range, *means = train_df.agg(
        avg("freight_value").cast("double"),
        F.max("freight_value") - F.min("freight_value"),
        *(avg(name) for name in FEATURES),
    ).first()
    if not freight_range:
        return lit(max(mean_freight or 0.0, 0.0))

    features = [coalesce(name, lit(mean or 0.0)) for name, mean in zip(FEATURES, means)]
    assembled_df = train_df.select(
        array_to_vector(array(*features)).alias("features"),
        col("freight_value").cast("double").alias("label"),
    )
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(assembled_df)
    terms = (
        value * float(weight)
        for value, weight in zip(features, model.coefficients.toArray())
    )
    return greatest(sum(terms, lit(model.intercept)), lit(0.0))


def predict_freight(star: Star, test_days: int = TEST_DAYS) -> DataFrame:
    """Predict freight for each order line, holding the last ``test_days`` out of training."""
    lines = materialize(build_shipment_features(star, test_days))
    prediction = fit_freight(lines.filter(~col("is_test")))
    return lines.withColumn("predicted_freight", prediction).drop(*FEATURES)
