import math
import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from marketloom.models import queries
from marketloom.models.centres import median_centres
from marketloom.models.clusters import cluster_buyers
from marketloom.models.freight import predict_freight
from marketloom.models.satisfaction import score_comments
from marketloom.rfm.metrics import METRICS
from marketloom.schemas import GEOLOCATION, LINE_KEY, MONEY, ORDER_REVIEWS
from marketloom.sources.raw import RawTables
from marketloom.warehouse.dimensions import ZIP
from marketloom.warehouse.star import DerivedStar
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    create_df,
    collect_rows,
)

SAMPLE = "sf0.01"


def as_pandas(df):
    return pd.DataFrame(collect_rows(df), columns=df.columns)


def total_distance(points, centre):
    return np.hypot(*(points - centre).T).sum()


def min_total_distance(points):
    """Estimate the minimum by coarse-to-fine grid search, also trying the first 50 points."""
    centre, radius = points.mean(axis=0), np.ptp(points, axis=0).max()
    offsets = np.array(
        [(a, b) for a in np.linspace(-1, 1, 7) for b in np.linspace(-1, 1, 7)]
    )
    for scale in 0.6 ** np.arange(40):
        candidates = centre + offsets * radius * scale
        distance_sums = np.linalg.norm(points[None] - candidates[:, None], axis=2).sum(
            axis=1
        )
        centre = candidates[distance_sums.argmin()]
    return min(
        total_distance(points, candidate) for candidate in [centre, *points[:50]]
    )


def assert_centres_are_near_optimal(geolocation):
    points_pdf = (
        as_pandas(geolocation).iloc[:, :3].replace([np.inf, -np.inf], np.nan).dropna()
    )
    groups = {
        prefix: rows.iloc[:, 1:].to_numpy() for prefix, rows in points_pdf.groupby(ZIP)
    }
    centres = median_centres(geolocation).collect()
    assert len(centres) == len(groups)
    for prefix, n, lat, lng, mean_distance in centres:
        total = total_distance(groups[prefix], (lat, lng))
        assert (n, mean_distance) == (
            len(groups[prefix]),
            pytest.approx(total / n, abs=1e-12),
        )
        assert total <= 1.01 * min_total_distance(groups[prefix]) + 1e-6 * n


def test_median_centres_are_near_optimal_on_sample_data(spark):
    raw = RawTables.from_parquet(spark, data_folder(SAMPLE))
    assert_centres_are_near_optimal(raw["geolocation"])


def test_median_centres_are_near_optimal_on_edge_cases(spark):
    rng = random.Random(4)

    def make_blob(lat, lng, n, stddev):
        return [(rng.gauss(lat, stddev), rng.gauss(lng, stddev)) for _ in range(n)]

    point_sets = {
        "one": [(1.0, 2.0)],
        "same": [(1.0, 2.0)] * 5,
        "two": [(0.0, 1.0), (1.0, 0.0)],
        "line": [(float(n), -2.0 * n) for n in range(6)],
        "stray": make_blob(-23, -46, 40, 0.01) + [(23.0, 46.0), (0.0, 0.0)],
        "missing": [(1.0, 1.0), (math.nan, 1.0), (None, 1.0), (1.0, math.inf)],
        "unlocated": [(None, None)],
        None: [(5.0, 5.0)],
    }
    for n in range(150):
        centres = [
            (rng.uniform(-9, 9), rng.uniform(-9, 9)) for _ in range(rng.randint(2, 4))
        ]
        stddev = rng.choice([0, 1e-6, 0.05, 0.3])
        point_sets[f"r{n}"] = [
            p for c in centres for p in make_blob(*c, rng.randint(1, 30), stddev)
        ]
    rows = [
        (prefix, *point) for prefix, points in point_sets.items() for point in points
    ]
    assert_centres_are_near_optimal(create_df(spark, rows, GEOLOCATION))


@pytest.mark.parametrize(
    "size, seed_cell", [("sf0.001", None), ("sf0.1", None), ("sf0.01", 1.0)]
)
def test_clusters_are_compact_and_converged(spark, monkeypatch, size, seed_cell):
    if seed_cell:
        monkeypatch.setattr("marketloom.models.clusters.SEED_CELL_SIZE", seed_cell)
    buyers = as_pandas(queries.rfm_clusters(spark, data_folder(size)))
    log_metrics = np.log1p(buyers[list(METRICS)].astype(float).clip(lower=0))
    features = (log_metrics - log_metrics.mean()) / log_metrics.std(ddof=0)
    centroids = features.groupby(buyers.cluster).mean()
    sq_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()[None]) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (sq_distances.argmin(axis=1) == buyers.cluster).mean() >= 0.99
    assert (
        sq_distances[buyers.index, buyers.cluster].sum()
        <= 0.4 * (features.to_numpy() ** 2).sum()
    )


def test_outliers_do_not_form_their_own_clusters(spark):
    buyers = spark.range(200_000).selectExpr(
        "int(id % 7 * 40) AS recency",
        "CASE id WHEN 0 THEN 1000000 WHEN 1 THEN 3000 ELSE 1 + int(id % 10 = 0) END AS frequency",
        "CAST(id % 9 * 30 AS DECIMAL(18, 2)) AS monetary",
    )
    cluster_sizes = cluster_buyers(buyers).groupBy("cluster").count()
    assert min(size for _, size in cluster_sizes.collect()) > 1000


@pytest.mark.parametrize("spends, clusters", [([5, 5, 5], 1), ([-5, 0, 9], 2)])
def test_identical_points_share_a_cluster_and_null_recency_is_excluded(
    spark, spends, clusters
):
    rows = [(3, 1, spend) for spend in spends] + [(None, 1, 70)]
    buyers = create_df(
        spark, rows, {"recency": "int", "frequency": "bigint", "monetary": MONEY}
    )
    cluster_ids = [row.cluster for row in cluster_buyers(buyers).collect()]
    assert (len(cluster_ids), len(set(cluster_ids))) == (3, clusters)


def test_freight_model_beats_median_baseline_without_label_leakage(spark):
    raw = RawTables.from_parquet(spark, data_folder(SAMPLE))
    predicted = predict_freight(DerivedStar(raw))
    lines = as_pandas(predicted).astype({"freight_value": float})
    test = lines[lines.is_test]
    train_median = lines[~lines.is_test].freight_value.median()
    mae = (test.freight_value - test.predicted_freight).abs().mean()
    assert mae <= 0.7 * (test.freight_value - train_median).abs().mean()

    altered_label = (
        when(col("is_test"), 999).otherwise(col("freight_value")).cast(MONEY)
    )
    items = raw["order_items"].join(
        predicted.select(*LINE_KEY, "is_test"), list(LINE_KEY)
    )
    tables = raw.marketplace() | {
        "order_items": items.withColumn("freight_value", altered_label)
    }
    rerun = predict_freight(DerivedStar(RawTables.of(tables)))
    assert_same_rows(
        collect_rows(rerun.drop("freight_value")),
        collect_rows(predicted.drop("freight_value")),
    )


def test_freight_model_handles_missing_features(spark, messy):
    lines = queries.freight_cost_model(spark, messy).collect()
    assert lines and all(0 <= line.predicted_freight < math.inf for line in lines)
    expected_sql = """
        SELECT order_id, order_item_id, freight_value, latest - day < 180 AS is_test
        FROM (SELECT *, order_purchase_timestamp::DATE AS day, max(day) OVER () AS latest
              FROM market_orders)
        JOIN order_items USING (order_id)
        WHERE freight_value IS NOT NULL AND day IS NOT NULL"""
    assert_matches_sql(
        list(lines[0].asDict())[:-1], [line[:-1] for line in lines], expected_sql, messy
    )


def test_sentiment_model_covers_every_comment_with_a_score_and_date(spark, messy):
    scored = queries.comment_sentiment_model(spark, messy)
    expected_sql = r"""
        SELECT order_id, review_creation_date, review_score, review_score <= 2 AS is_negative,
               latest - day < 180 AS is_test
        FROM (SELECT *, review_creation_date::DATE AS day, max(day) OVER () AS latest
              FROM order_reviews)
        WHERE review_score IS NOT NULL AND day IS NOT NULL
          AND regexp_matches(review_comment_message, '[^\pZ\s]')"""
    rows = collect_rows(scored)
    assert all(0 <= row[-1] <= 1 for row in rows)
    assert_matches_sql(
        scored.columns[:-1], [row[:-1] for row in rows], expected_sql, messy
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_sentiment_model_meets_auc_threshold_on_test_set(spark, size):
    scored = as_pandas(queries.comment_sentiment_model(spark, data_folder(size)))
    assert scored.p_negative.between(0, 1).all()
    test = scored[scored.is_test]
    n_negative = test.is_negative.sum()
    n_non_negative = (~test.is_negative).sum()
    u_statistic = (
        test.p_negative.rank()[test.is_negative].sum()
        - n_negative * (n_negative + 1) / 2
    )
    assert u_statistic / (n_negative * n_non_negative) >= 0.88


def test_sentiment_predictions_ignore_case_whitespace_and_test_labels(spark):
    # The review comments are synthetic.
    train_date = datetime(2023, 1, 1)
    test_date = datetime(2024, 1, 1)
    train_rows = [
        ("a", 1, "not good", train_date),
        ("b", 5, "very good", train_date),
        ("c", 5, "good", train_date),
    ]
    invalid_rows = [
        ("d", 1, " \xa0", train_date),
        ("e", None, "bad", train_date),
        ("f", 1, "bad", None),
    ]

    def predict(score):
        test_rows = [
            ("x", score, "not good", test_date),
            ("y", score, "\xa0NOT Good\n", test_date),
        ]
        test_rows.append(("z", 4, "!", test_date))
        scored = score_comments(
            create_df(spark, train_rows + invalid_rows + test_rows, ORDER_REVIEWS)
        )
        return dict(collect_rows(scored.select("order_id", "p_negative")))

    baseline = predict(1)
    assert set(baseline) == set("abcxyz")
    assert baseline["x"] == baseline["y"] > baseline["c"]
    assert predict(5) == pytest.approx(baseline)


def test_sentiment_model_retains_rare_terms_in_large_vocabulary(spark):
    # The review comments are synthetic. In training, filler terms occur twice, rare terms once.
    train_date = datetime(2023, 1, 1)
    test_date = datetime(2024, 1, 1)
    fillers = [" ".join(f"w{n}x{k}" for k in range(100)) for n in range(1600)]
    rows = [
        ("filler", score, comment, train_date)
        for comment in fillers
        for score in (1, 5)
    ]
    rows += [("old", 1, "awful", train_date), ("old", 5, "lovely", train_date)]
    rows += [(word, 3, word, test_date) for word in ("awful", "lovely")]
    scored = score_comments(create_df(spark, rows, ORDER_REVIEWS)).filter("is_test")
    predictions = dict(collect_rows(scored.select("order_id", "p_negative")))
    assert predictions == pytest.approx({"awful": 2 / 3, "lovely": 1 / 3}, abs=1e-4)
