"""Queries that fit models to a directory of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.models.centres import median_centres
from marketloom.models.clusters import cluster_buyers
from marketloom.models.freight import predict_freight
from marketloom.models.satisfaction import regress_score_on_delivery, score_comments
from marketloom.reports.delivery import reviewed_deliveries
from marketloom.rfm.metrics import buyer_metrics
from marketloom.sources.raw import RawTables
from marketloom.warehouse.star import DerivedStar


def zip_median_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zip prefix's median centre, which is robust to outlier coordinates."""
    return median_centres(RawTables.from_parquet(spark, data_dir)["geolocation"])


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five groups by recency, frequency and spend."""
    return cluster_buyers(buyer_metrics(DerivedStar.from_parquet(spark, data_dir)))


def review_delivery_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in review score per day of delivery time, by customer state."""
    raw = RawTables.from_parquet(spark, data_dir)
    deliveries = reviewed_deliveries(
        raw["market_orders"], raw["customers"], raw["order_reviews"]
    )
    return regress_score_on_delivery(deliveries)


def freight_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict order line freight from size and distance, holding out the latest orders."""
    return predict_freight(DerivedStar.from_parquet(spark, data_dir))


def comment_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a negative review per comment, holding out the latest reviews."""
    return score_comments(RawTables.from_parquet(spark, data_dir)["order_reviews"])
