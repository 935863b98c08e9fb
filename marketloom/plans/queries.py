"""Entry points that run the end-to-end pipelines on a directory of raw Parquet tables.

Outputs are written under ``output_dir``, or to a scratch directory if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from marketloom.plans.audit_run import run_audit
from marketloom.plans.refresh import run_refresh
from marketloom.plans.segmentation import run_segmentation
from marketloom.plans.shopper_load import load_shoppers
from marketloom.plans.warehouse_load import load_warehouse
from marketloom.reports.views import publish_views, summarize_published_views
from marketloom.sources.raw import RawTables
from marketloom.sources.store import TableStore
from marketloom.warehouse.star import DerivedStar, StoredStar


def quality_audit_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full audit, write its reports, and return each check's findings."""
    return run_audit(
        _load_verified_tables(spark, data_dir), TableStore(spark, output_dir)
    )


def warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build, validate and write the star schema; return expected and stored rows per table."""
    return load_warehouse(
        _load_verified_tables(spark, data_dir), TableStore(spark, output_dir)
    )


def kpi_views_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the warehouse, publish the dashboard views over it, and summarize each view."""
    store = TableStore(spark, output_dir)
    load_warehouse(_load_verified_tables(spark, data_dir), store)
    publish_views(StoredStar(store))
    return summarize_published_views(spark)


def rfm_segmentation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and segment every buyer, then write, export and return the result."""
    return run_segmentation(
        DerivedStar(_load_verified_tables(spark, data_dir)),
        TableStore(spark, output_dir),
    )


def shoppers_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and enrich the shopper table, then write and return it."""
    return load_shoppers(
        _load_verified_tables(spark, data_dir)["shoppers"],
        TableStore(spark, output_dir),
    )


def full_refresh_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run or resume the audit, load, views and segmentation stages; return the headline KPIs."""
    return run_refresh(
        _load_verified_tables(spark, data_dir), TableStore(spark, output_dir)
    )


def _load_verified_tables(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables.from_parquet(spark, data_dir, verify=True)
