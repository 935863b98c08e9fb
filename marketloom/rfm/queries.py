"""RFM metrics, scores and segment reports over a directory of raw Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketloom.rfm import scoring, summaries
from marketloom.rfm.metrics import (
    buyer_metrics,
    buyer_totals,
    compute_rfm,
    delivered_purchases,
)
from marketloom.rfm.scoring import segment_buyers
from marketloom.warehouse.star import DerivedStar


def rfm_metrics_at_snapshot(
    spark: SparkSession, data_dir: str, snapshot_date: date | None = date(2024, 6, 30)
) -> DataFrame:
    """Return each customer's RFM metrics, with recency relative to ``snapshot_date``."""
    purchases = delivered_purchases(DerivedStar.from_parquet(spark, data_dir))
    return compute_rfm(purchases, snapshot_date)


def rfm_ntile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``ntile`` quintiles and a three-digit RFM cell per customer, for any order status."""
    return scoring.quintile_cells(DerivedStar.from_parquet(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM scores, based on approximate quantiles."""
    return scoring.approx_score_rfm(
        buyer_metrics(DerivedStar.from_parquet(spark, data_dir))
    )


def rfm_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for recency, frequency and spend."""
    return summaries.describe_metrics(
        buyer_metrics(DerivedStar.from_parquet(spark, data_dir))
    )


def rfm_frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common purchase frequencies and the percentage of one-time customers."""
    purchases = delivered_purchases(DerivedStar.from_parquet(spark, data_dir))
    return summaries.frequency_distribution(buyer_totals(purchases))


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of recency, capped frequency and capped spend."""
    return summaries.metric_histograms(
        buyer_metrics(DerivedStar.from_parquet(spark, data_dir))
    )


def rfm_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and value range for each metric and score."""
    return summaries.score_distribution(
        segment_buyers(DerivedStar.from_parquet(spark, data_dir))
    )


def rfm_monetary_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean spend for each pair of recency score and frequency score."""
    star = DerivedStar.from_parquet(spark, data_dir)
    return summaries.monetary_grid(segment_buyers(star, score_spend=False))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, spend, and mean recency and frequency per segment."""
    star = DerivedStar.from_parquet(spark, data_dir)
    return summaries.segment_summary(segment_buyers(star, score_spend=False))


def segment_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended marketing action for each segment."""
    return summaries.segment_actions(segment_summary(spark, data_dir))


def segment_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and revenue KPIs for the churn-risk and Champions segments."""
    return summaries.segment_headlines(segment_summary(spark, data_dir))


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer transitions between segments over the last 180 days."""
    star = DerivedStar.from_parquet(spark, data_dir)
    return summaries.segment_migration(delivered_purchases(star))
