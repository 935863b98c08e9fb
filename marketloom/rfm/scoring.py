"""RFM scoring (1 to 5 per metric) and customer segment assignment.

Most customers order only once and tie on frequency, so their frequency scores depend solely on the
customer ID tie-breaker. This keeps the quintiles equal in size, but the score carries no
information about those customers.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    datediff,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from marketloom.functions.columns import recode
from marketloom.functions.numeric import money_sum
from marketloom.functions.orders import order_payment
from marketloom.operators.ranking import (
    bucket_number,
    middle_score,
    with_ntiles,
    with_rank_scores,
)
from marketloom.rfm.metrics import CUSTOMER_KEY, buyer_metrics, compute_rfm
from marketloom.schemas import require_columns
from marketloom.sources.scratch import materialize, materialize_and_observe
from marketloom.warehouse.star import Star

LEVELS = 5
SCORED_METRICS = {"r_score": "recency", "f_score": "frequency", "m_score": "monetary"}

# Score cells per segment: the first digit is the recency score, the second the frequency score.
SEGMENT_CELLS = {
    "Champions": (55,),
    "Loyal": (44, 45, 54),
    "At Risk": (24, 34, 35),
    "Can't Lose Them": (15, 25),
    "Potential Loyalist": (31, 32, 33, 41, 42, 43),
    "Hibernating": (12, 13, 21, 22, 23),
    "Lost": (11,),
}
OTHER_SEGMENT = "Others"

# Approximate cut points use the nearest quantile on an evenly spaced grid with this many steps.
_QUANTILE_STEPS = 1000


def score_rfm(
    rfm: DataFrame,
    levels: int = LEVELS,
    *,
    customer_col: str = CUSTOMER_KEY,
    scores: Sequence[str] = tuple(SCORED_METRICS),
) -> DataFrame:
    """Add the ``scores`` columns by exact rank, from 1 (worst) to ``levels`` (best)."""
    require_columns(rfm, [customer_col, *(SCORED_METRICS[score] for score in scores)])
    return with_rank_scores(
        rfm, {score: _signed_metric(score) for score in scores}, customer_col, levels
    )


def approx_score_rfm(
    rfm: DataFrame, levels: int = LEVELS, *, customer_col: str = CUSTOMER_KEY
) -> DataFrame:
    """Add all three scores using single-pass quantile sketches, without shuffling customer rows.

    A sketch cannot split tied values, so each value gets hash-based jitter of a fraction of a day,
    an order or a cent. This breaks ties while preserving the order of distinct values.
    """
    jittered = {}
    for score in SCORED_METRICS:
        step = 0.01 if score == "m_score" else 1.0
        jitter = xxhash64(customer_col, lit(score)).cast("double") / 2.0**65 + 0.5
        jittered[score] = _signed_metric(score).cast("double") + jitter * step

    probabilities = lit(np.linspace(0, 1, _QUANTILE_STEPS + 1))
    stats = rfm.agg(
        *(
            struct(count(metric), percentile_approx(metric, probabilities)).alias(score)
            for score, metric in jittered.items()
        )
    ).first()

    def build_score_column(score: str) -> Column:
        n, quantiles = stats[score]
        default_score = lit(middle_score(levels))
        if n < 2:
            return default_score
        max_ranks = (1 + level * (n - 1) // levels for level in range(1, levels))
        cut_points = (
            quantiles[round((rank - 0.5) / n * _QUANTILE_STEPS)] for rank in max_ranks
        )
        return coalesce(
            bucket_number(jittered[score] > cut for cut in cut_points), default_score
        )

    return rfm.withColumns({score: build_score_column(score) for score in jittered})


def segment_for_scores(r_score: str = "r_score", f_score: str = "f_score") -> Column:
    """Map recency and frequency scores to a segment name. The monetary score is not used."""
    segment_by_cell = {
        str(cell): name for name, cells in SEGMENT_CELLS.items() for cell in cells
    }
    return recode(concat(r_score, f_score), segment_by_cell, OTHER_SEGMENT)


def assign_segment(scored: DataFrame) -> DataFrame:
    """Add a ``segment`` column based on each customer's recency and frequency scores."""
    require_columns(scored, ["r_score", "f_score"])
    return scored.withColumn("segment", segment_for_scores())


def segment_buyers(star: Star, *, score_spend: bool = True) -> DataFrame:
    """Return metrics, scores and segment per customer. ``score_spend=False`` saves one sort."""
    scores = [score for score in SCORED_METRICS if score_spend or score != "m_score"]
    return assign_segment(score_rfm(buyer_metrics(star), scores=scores))


def segment_sales(
    sales: DataFrame,
    *,
    buyer: str,
    order: str,
    time: str,
    amount: str,
    snapshot_date: date | None = None,
) -> DataFrame:
    """Return metrics, scores and segment per customer for any sales table, given its column names.

    The table must have one row per order, or line items that each repeat the order's ``amount``.
    """
    columns = {
        "customer_col": buyer,
        "order_col": order,
        "date_col": time,
        "monetary_col": amount,
    }
    metrics = compute_rfm(sales, snapshot_date, **columns).withColumnRenamed(
        buyer, CUSTOMER_KEY
    )
    scored = score_rfm(metrics if snapshot_date is None else materialize(metrics))
    return assign_segment(scored).withColumnRenamed(CUSTOMER_KEY, buyer)


def quintile_cells(star: Star, payment_grain: str = "line") -> DataFrame:
    """Compute ``ntile`` scores and RFM cells over orders of any status.

    Payments are counted once per line item by default. No segments are assigned.
    """
    customers = star.dimension("dim_customer").withColumn("is_known", lit(True))
    # Orders with no matching customer are not scored, but can determine the latest purchase date.
    totals, latest_date = materialize_and_observe(
        star.orders("customer_id", "date_id", "payment_value")
        .join(customers, "customer_id", "left")
        .groupBy("is_known", CUSTOMER_KEY)
        .agg(
            F.max("date_id").alias("last"),
            count("*").alias("frequency"),
            money_sum(order_payment(payment_grain)).alias("monetary"),
        ),
        F.max("last"),
    )
    recency = datediff(lit(latest_date), "last").alias("recency_days")
    rfm = totals.filter("is_known").select(
        CUSTOMER_KEY, recency, "frequency", "monetary"
    )
    sort_keys = {
        score: _signed_metric(score, "recency_days") for score in SCORED_METRICS
    }
    scored = with_ntiles(rfm, sort_keys, CUSTOMER_KEY, LEVELS, nulls_first=["r_score"])
    return scored.withColumn("rfm_cell", concat(*sort_keys))


def _signed_metric(score: str, recency_col: str = "recency") -> Column:
    """Return the metric for ``score``, negating recency so that higher is always better."""
    return {
        "r_score": -col(recency_col),
        # Sorted together with monetary values, a bigint would widen their common type beyond
        # Spark's compact (long-backed) decimal representation.
        "f_score": col("frequency").cast("decimal(16,0)"),
        "m_score": col("monetary"),
    }[score]
