"""Resumable full refresh pipeline: audit, warehouse load, views and segmentation."""

import hashlib
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json, xxhash64

from marketloom.operators.frames import combine_scalars, union_all
from marketloom.plans.audit_run import run_audit
from marketloom.plans.segmentation import SEGMENT_TABLE, run_segmentation
from marketloom.plans.warehouse_load import load_warehouse
from marketloom.reports import kpis
from marketloom.reports.views import publish_views
from marketloom.rfm.summaries import segment_headlines, segment_summary
from marketloom.sources import files
from marketloom.sources.raw import RawTables
from marketloom.sources.store import TableStore
from marketloom.warehouse.star import StoredStar

logger = logging.getLogger(__name__)

AUDIT_FOLDER = "audit"
WAREHOUSE_FOLDER = "warehouse"
RUNS_FOLDER = "runs"


def run_refresh(
    raw: RawTables, output: TableStore, *, resume: bool = True
) -> DataFrame:
    """Rebuild every output under ``output`` and return the :func:`executive_summary`.

    Each completed stage writes a marker file to ``runs/<number>``, and a failure aborts the run.
    If ``resume`` is set and the last run is incomplete and had the same input data, it resumes from
    the first stage without a marker. Views are session-scoped and cheap to create, so a resumed run
    always republishes them.
    """
    spark = output.spark
    audit_store = TableStore(spark, output.path(AUDIT_FOLDER))
    warehouse_store = TableStore(spark, output.path(WAREHOUSE_FOLDER))
    stages = {
        "audit": lambda: run_audit(raw, audit_store),
        "warehouse": lambda: load_warehouse(raw, warehouse_store),
        "views": lambda: publish_views(StoredStar(warehouse_store)),
        "segmentation": lambda: run_segmentation(
            StoredStar(warehouse_store), warehouse_store
        ),
    }

    runs_dir = output.path(RUNS_FOLDER)
    run_id = files.max_numeric_suffix(spark, runs_dir)
    markers = set(files.list_child_names(spark, files.join(runs_dir, str(run_id))))
    input_marker = f"input_{_fingerprint(raw)}"
    if not (resume and input_marker in markers) or markers >= set(stages):
        run_id, markers = run_id + 1, set()
        files.touch(spark, files.join(runs_dir, str(run_id), input_marker))

    for stage, run_stage in stages.items():
        if stage in markers - {"views"}:
            logger.info("run %d: stage %s is already done", run_id, stage)
            continue
        logger.info("run %d: starting stage %s", run_id, stage)
        run_stage()
        files.touch(spark, files.join(runs_dir, str(run_id), stage))
    return executive_summary(raw, warehouse_store.read(SEGMENT_TABLE))


def executive_summary(raw: RawTables, segmented: DataFrame) -> DataFrame:
    """Return a single row with the six headline KPIs."""
    orders = raw["market_orders"]
    payments = raw["order_payments"]
    segment_kpis = segment_headlines(segment_summary(segmented))
    return combine_scalars(
        kpis.total_revenue(payments),
        kpis.total_orders(orders),
        kpis.average_order_value(orders, payments),
        kpis.average_review_score(raw["order_reviews"]),
        kpis.delivery_performance(orders).select("on_time_pct"),
        segment_kpis.select(col("champions_pct").alias("champions_revenue_pct")),
    )


def _fingerprint(raw: RawTables) -> str:
    """Hash the tables' contents, independent of row order, file layout and format."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(20,0)")
    checksums = union_all(
        table.agg(
            lit(name).alias("name"), count("*").alias("n"), F.sum(row_hash).alias("sum")
        )
        for name, table in raw.marketplace().items()
    )
    return hashlib.sha256(repr(sorted(checksums.collect())).encode()).hexdigest()[:32]
