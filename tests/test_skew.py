"""Test skew handling: a hot key with a third of a table's rows must be split across tasks."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from marketloom import catalog
from marketloom.models import centres
from marketloom.models.satisfaction import score_comments
from marketloom.reports import customers, products
from marketloom.sources.raw import RawTables
from marketloom.sources.scratch import materialize
from marketloom.streaming import jobs
from marketloom.warehouse import fact
from marketloom.warehouse.star import DerivedStar
from tests.support import (
    assert_same_rows,
    data_folder,
    get_physical_plan,
    collect_rows,
    write_tables,
)

ROWS = 60_000


@pytest.fixture
def cluster_like(spark):
    """Return a session with size thresholds scaled down to mimic production data volumes."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }.items():
        session.conf.set(name, value)
    return session


def create_skewed_star_schema(spark, *skewed_cols):
    """Build a star schema where each of ``skewed_cols`` has one value in a third of the rows."""

    def create_table(*expressions, keys=()):
        key_exprs = [
            f"string(if({key in skewed_cols} AND id % 3 = 0, 0, id)) AS {key}"
            for key in keys
        ]
        return spark.range(ROWS, numPartitions=8).selectExpr(*expressions, *key_exprs)

    measures = ["name_lenght", "description_lenght", "photos_qty", "weight_g"]
    measures += ["length_cm", "height_cm", "width_cm"]
    amount_expr = "CAST(id AS DECIMAL(18, 2))"
    tables = {
        "order_items": create_table(
            "int(if(id % 3 = 0, id / 3, 1)) AS order_item_id",
            f"{amount_expr} AS price",
            f"{amount_expr} AS freight_value",
            keys=["order_id", "product_id"],
        ),
        "order_payments": create_table(
            "string(id) AS order_id",
            f"{amount_expr} AS payment_value",
            "1 AS payment_installments",
        ),
        "market_orders": create_table(
            "string(id) AS order_id",
            "'delivered' AS order_status",
            "localtimestamp() AS order_purchase_timestamp",
            "localtimestamp() AS order_delivered_customer_date",
            "localtimestamp() AS order_estimated_delivery_date",
            keys=["customer_id"],
        ),
        "customers": create_table(
            *(f"string(id) AS customer_{name}" for name in ("id", "unique_id", "city")),
            *(f"'AA' AS customer_{name}" for name in ("state", "zip_code_prefix")),
        ),
        "products": create_table(
            "string(id) AS product_id",
            "string(id % 50) AS product_category_name",
            *(f"1 AS product_{name}" for name in measures),
        ),
        "category_translation": spark.range(50).selectExpr(
            "string(id) AS product_category_name",
            "string(id) AS product_category_name_english",
        ),
    }
    return DerivedStar(RawTables.of(tables))


def test_skewed_order_is_distributed_across_partitions(cluster_like, monkeypatch):
    monkeypatch.setattr(fact, "LINES_PER_BLOCK", 500)
    fact_df = create_skewed_star_schema(cluster_like, "order_id").fact(
        "order_id", "payment_value"
    )
    partition_counts = (
        fact_df.groupBy(spark_partition_id()).agg(count("payment_value")).collect()
    )
    assert sum(n for _, n in partition_counts) == ROWS
    assert max(n for _, n in partition_counts) < ROWS / 15


def test_salting_preserves_results(spark, messy, monkeypatch):
    star = DerivedStar.from_parquet(spark, messy)
    unsalted_rows = collect_rows(star.fact())
    monkeypatch.setattr(fact, "LINES_PER_BLOCK", 3)
    salted_df = star.fact()
    assert "_block" in get_physical_plan(salted_df)
    assert_same_rows(collect_rows(salted_df), unsalted_rows)


@pytest.mark.parametrize(
    "report, key",
    [
        (customers.state_revenue, "customer_id"),
        (products.paid_revenue_by_category, "product_id"),
    ],
)
def test_dimension_joins_use_aqe_skew_join(cluster_like, report, key):
    result_df = report(create_skewed_star_schema(cluster_like, key))
    result_df.collect()
    assert "Join(skew=true)" in get_physical_plan(result_df)


def capture_write_plans(monkeypatch, module):
    """Return a list that collects the final plan of each DataFrame the module materializes."""
    plans = []

    def materialize_spy(df):
        df.collect()
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return plans


def test_median_centres_uses_skew_join_for_hot_zip_prefix(cluster_like, monkeypatch):
    plans = capture_write_plans(monkeypatch, centres)
    points_df = cluster_like.range(ROWS, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id % 2000)) AS geolocation_zip_code_prefix",
        "sin(id) AS geolocation_lat",
        "cos(id * id) AS geolocation_lng",
    )
    centres.median_centres(points_df)
    join_plans = [plan for plan in plans if "Join" in plan]
    assert len(join_plans) == 2 and all(
        "Join(skew=true)" in plan for plan in join_plans
    )


def test_score_comments_uses_skew_join_for_frequent_word(cluster_like):
    reviews_df = cluster_like.range(ROWS, numPartitions=8).selectExpr(
        "string(id) AS order_id",
        "int(id % 5 + 1) AS review_score",
        "concat('the w', id) AS review_comment_message",
        "make_timestamp_ntz(int(2020 + id % 3), 1, 1, 0, 0, 0) AS review_creation_date",
    )
    scored_df = score_comments(reviews_df)
    scored_df.collect()
    assert "Join(skew=true)" in get_physical_plan(scored_df)


@pytest.mark.parametrize(
    "name, total",
    [("stream_monthly_active", "n_orders"), ("stream_rfm_metrics", "frequency")],
)
def test_streaming_job_aggregates_hot_key_before_join(
    spark, tmp_path, monkeypatch, name, total
):
    customer_ids = ["hot" if n % 3 == 0 else str(n) for n in range(300)]
    purchased_at = datetime(2024, 1, 1)
    folder = write_tables(
        tmp_path,
        market_orders=[
            (str(n), customer_id, "delivered", purchased_at)
            for n, customer_id in enumerate(customer_ids)
        ],
        order_items=[(str(n), 1) for n in range(300)],
        customers=[(customer_id, customer_id) for customer_id in set(customer_ids)],
    )
    hot_key_counts = []

    def materialize_spy(df, *args):
        materialized_df = materialize(df, *args)
        if "customer_id" in materialized_df.columns:
            hot_key_counts.append(materialized_df.filter("customer_id = 'hot'").count())
        return materialized_df

    monkeypatch.setattr(jobs, "materialize", materialize_spy)
    assert catalog.queries()[name](spark, folder).agg(F.sum(total)).first()[0] == 300
    assert hot_key_counts[-1] == 1


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, messy):
    plan = get_physical_plan(
        products.top_products_per_category(DerivedStar.from_parquet(spark, messy))
    )
    assert "row_number(), 3, Partial" in plan


def test_report_prunes_unused_tables_and_columns(spark):
    plan = get_physical_plan(
        products.top_categories(DerivedStar.from_parquet(spark, data_folder("sf0.001")))
    )
    assert "ReadSchema: struct<product_id:string,price:decimal(18,2)>" in plan
    assert plan.count("ReadSchema") == 3
