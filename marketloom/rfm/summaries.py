"""Summary reports on customer RFM metrics, scores and segments."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    desc,
    inline,
    lit,
    nullif,
    struct,
    unix_date,
    when,
)

from marketloom.functions.columns import cap, alias_columns, recode
from marketloom.functions.numeric import (
    money_sum,
    money_sum_or_zero,
    null_to_zero,
    percent,
    rounded_mean,
    rounded_percent,
)
from marketloom.operators.quantiles import column_quantiles
from marketloom.operators.ranking import with_rank_scores
from marketloom.operators.statistics import describe, grand_total, histograms
from marketloom.rfm.metrics import METRICS, CUSTOMER_KEY
from marketloom.rfm.scoring import LEVELS, SCORED_METRICS, segment_for_scores
from marketloom.schemas import MONEY
from marketloom.sources.scratch import materialize, materialize_and_observe

# Recommended marketing action for each segment.
SEGMENT_ACTIONS = {
    "Champions": "protect via VIP program, early access to new products, loyalty rewards",
    "Loyal": "upsell premium products, offer referral incentives",
    "Potential Loyalist": "nurture with personalised offers to increase purchase frequency",
    "At Risk": "win-back campaign — targeted discount + reactivation email (priority)",
    "Can't Lose Them": "urgent personal outreach, exclusive high-value retention offer",
    "Hibernating": "low-cost 'We miss you' email with small incentive",
    "Lost": "minimal spend — broad reactivation only if cost-effective",
    "Others": "investigate purchasing pattern and reclassify",
}
DEFAULT_ACTION = "monitor"

CHURN_RISK_SEGMENTS = ("At Risk", "Can't Lose Them")
HISTOGRAM_BINS = {"recency": 50, "frequency": 10, "monetary": 50}


def describe_metrics(rfm: DataFrame) -> DataFrame:
    """Return summary statistics for the RFM metrics."""
    return (
        describe(rfm.select(*METRICS))
        .drop("nulls")
        .withColumnRenamed("column_name", "metric")
    )


def frequency_distribution(rfm: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most common order counts and the percentage of one-time customers."""
    # N orders yield at most sqrt(2N) distinct frequencies, so a single-partition window is safe.
    n_customers = col("n_customers")
    return (
        rfm.groupBy("frequency")
        .agg(count("*").alias("n_customers"))
        .withColumn("one_time", when(col("frequency") == 1, n_customers).otherwise(0))
        .withColumn(
            "one_time_pct", percent(grand_total("one_time"), grand_total("n_customers"))
        )
        .drop("one_time")
        .orderBy(n_customers.desc(), "frequency")
        .limit(n)
    )


def metric_histograms(
    rfm: DataFrame, frequency_cap: int = 10, monetary_quantile: float = 0.99
) -> DataFrame:
    """Return histograms of the RFM metrics, capping the long tails of frequency and spend."""
    (monetary_cap,) = column_quantiles([rfm.select("monetary")], [monetary_quantile])[
        "monetary"
    ]
    capped = rfm.select(
        "recency",
        cap("frequency", frequency_cap).alias("frequency"),
        cap("monetary", monetary_cap).alias("monetary"),
    )
    binned = histograms(capped, bins=HISTOGRAM_BINS)
    return binned.withColumnsRenamed({"column_name": "metric", "n": "n_customers"})


def score_distribution(scored: DataFrame) -> DataFrame:
    """Return the customer count and value range for each metric and score."""
    metric_structs = (
        struct(
            *alias_columns(
                metric=lit(metric), score=col(score), value=col(metric).cast(MONEY)
            )
        )
        for score, metric in SCORED_METRICS.items()
    )
    return (
        scored.select(inline(array(*metric_structs)))
        .groupBy("metric", "score")
        .agg(
            count("*").alias("n_customers"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def monetary_grid(scored: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Pivot mean spend by recency score (rows) and frequency score (columns); empty cells are 0."""
    return (
        scored.withColumn("column", concat(lit("f"), "f_score"))
        .groupBy("r_score")
        .pivot("column", [f"f{score}" for score in range(1, levels + 1)])
        .agg(avg(col("monetary").cast("double")))
        .fillna(0)
        .orderBy(desc("r_score"))
    )


def segment_summary(segmented: DataFrame) -> DataFrame:
    """Return each segment's size, spend, and mean recency and frequency, highest spend first."""

    def percent_of_total(column: str) -> Column:
        return rounded_percent(column, grand_total(column), 1, half_even=True)

    return (
        segmented.groupBy("segment")
        .agg(
            count("*").alias("n_customers"),
            money_sum("monetary").alias("total_monetary"),
            rounded_mean("recency", 1, half_even=True).alias("avg_recency"),
            rounded_mean("frequency", 2, half_even=True).alias("avg_frequency"),
        )
        .select(
            "segment",
            "n_customers",
            percent_of_total("n_customers").alias("pct_customers"),
            "total_monetary",
            percent_of_total("total_monetary").alias("pct_revenue"),
            "avg_recency",
            "avg_frequency",
        )
        .orderBy(desc("total_monetary"), "segment")
    )


def segment_actions(summary: DataFrame) -> DataFrame:
    """Return customer count, spend and recommended action for each :func:`segment_summary` row."""
    action = recode("segment", SEGMENT_ACTIONS, DEFAULT_ACTION).alias("action")
    return summary.select("segment", "n_customers", "total_monetary", action)


def segment_headlines(summary: DataFrame) -> DataFrame:
    """Aggregate a :func:`segment_summary` to one row of overall, churn-risk and Champions KPIs."""
    is_at_risk = col("segment").isin(*CHURN_RISK_SEGMENTS)
    is_champion = col("segment") == "Champions"

    def count_customers(condition: Column) -> Column:
        return null_to_zero(F.sum(when(condition, col("n_customers"))))

    def sum_spend(condition: Column) -> Column:
        return money_sum_or_zero(when(condition, col("total_monetary")))

    all_rows = lit(True)
    return summary.agg(
        *alias_columns(
            n_customers=count_customers(all_rows),
            n_segments=count("segment"),
            total_revenue=sum_spend(all_rows),
            at_risk_customers=count_customers(is_at_risk),
            at_risk_revenue=sum_spend(is_at_risk),
            at_risk_pct=rounded_percent(
                sum_spend(is_at_risk), sum_spend(all_rows), 1, half_even=True
            ),
            champions=count_customers(is_champion),
            champions_pct=rounded_percent(
                sum_spend(is_champion), sum_spend(all_rows), 1, half_even=True
            ),
        )
    )


def segment_migration(purchases: DataFrame, days: int = 180) -> DataFrame:
    """Return customer count and spend for each segment transition over the last ``days`` days.

    Previous segments are scored using only purchases on or before the cutoff date. Customers with
    no purchases by then are labeled 'New'.
    """
    purchases, latest_date = materialize_and_observe(
        purchases.drop("order_id"), F.max("date_id")
    )
    cutoff = latest_date and latest_date - timedelta(days=days)
    purchase_day = unix_date("date_id")
    prior_purchase_day = when(col("date_id") <= lit(cutoff), purchase_day)
    metrics = materialize(
        purchases.groupBy(CUSTOMER_KEY).agg(
            *alias_columns(
                r_now=F.max(purchase_day),
                f_now=count("*"),
                r_before=F.max(prior_purchase_day),
                f_before=nullif(count(prior_purchase_day), lit(0)),
                monetary=money_sum_or_zero("payment_value"),
            )
        )
    )
    sort_keys = {name: col(name) for name in ("r_now", "f_now", "r_before", "f_before")}
    metrics = metrics.withColumn("is_new", col("f_before").isNull())
    prev_segment = when(col("is_new"), "New").otherwise(
        segment_for_scores("r_before", "f_before")
    )
    return (
        with_rank_scores(metrics, sort_keys, CUSTOMER_KEY, LEVELS)
        .groupBy(
            prev_segment.alias("segment_before"),
            segment_for_scores("r_now", "f_now").alias("segment_now"),
        )
        .agg(
            count("*").alias("n_customers"), money_sum("monetary").alias("monetary_now")
        )
    )
