"""K-means clustering of buyers, as an alternative to the fixed segment grid."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from marketloom.functions.columns import alias_columns
from marketloom.rfm.metrics import METRICS
from marketloom.sources.scratch import materialize
from marketloom.threads import map_concurrently

# Grid cell width in standard deviations. Initialization treats each cell as one weighted point.
SEED_CELL_SIZE = 0.02
# Fitting stops when an iteration reassigns at most this fraction of buyers.
CONVERGENCE_TOLERANCE = 0.005

Centres = Sequence[Sequence[float]]


def cluster_buyers(
    rfm: DataFrame, k: int = 5, n_init: int = 4, seed: int = 7
) -> DataFrame:
    """Assign a ``cluster`` from 0 to ``k - 1`` to each buyer with a non-null recency.

    The metrics have long tails and different units, so each is log-transformed and standardized.
    Centres are initialized from the best of ``n_init`` fast fits on grid-aggregated data, then
    refined with Lloyd's algorithm over all buyers until convergence.
    """
    valid_rfm = rfm.filter(col("recency").isNotNull())
    scaled = {
        f"_axis_{index}": expr
        for index, expr in enumerate(_standardized_logs(valid_rfm))
    }
    if not scaled:
        return valid_rfm.withColumn("cluster", lit(0))
    buyers = valid_rfm.withColumns(scaled)
    features = [col(name) for name in scaled]
    centres = _refine_centres(
        buyers, features, _initialize_centres(buyers, features, k, n_init, seed)
    )
    return buyers.withColumn("cluster", _nearest_centre_index(features, centres)).drop(
        *scaled
    )


def _initialize_centres(
    buyers: DataFrame, features: list[Column], k: int, n_init: int, seed: int
) -> Centres:
    cell_mean = array_to_vector(array(*map(avg, features)))
    cells = materialize(
        buyers.groupBy(*(floor(feature / SEED_CELL_SIZE) for feature in features))
        .agg(cell_mean.alias("features"), count("*").alias("people"))
        .select("features", "people")
    )

    def fit(seed_offset: int) -> KMeansModel:
        # The default initialization ignores weights and would waste clusters on isolated outliers.
        kmeans = KMeans(
            k=k, initMode="random", seed=seed + seed_offset, maxIter=100, tol=2e-3
        )
        return kmeans.setWeightCol("people").fit(cells)

    models = map_concurrently(buyers.sparkSession, fit, range(n_init))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _refine_centres(
    buyers: DataFrame, features: list[Column], centres: Centres
) -> Centres:
    """Run Lloyd's algorithm until cluster assignments converge, and return the centres.

    Every iteration that reassigns a buyer lowers the sum of squared distances, so this terminates.
    """
    previous = None
    while True:
        cluster = _nearest_centre_index(features, centres)
        reassigned = (
            cluster != _nearest_centre_index(features, previous)
            if previous
            else lit(True)
        )
        clusters = (
            buyers.groupBy(cluster.alias("cluster"))
            .agg(
                *alias_columns(
                    mean=array(*map(avg, features)),
                    n=count("*"),
                    moved=count_if(reassigned),
                )
            )
            .collect()
        )
        if sum(row.moved for row in clusters) <= CONVERGENCE_TOLERANCE * sum(
            row.n for row in clusters
        ):
            return previous
        previous = centres
        centres = [row.mean for row in sorted(clusters)]


def _nearest_centre_index(features: list[Column], centres: Centres) -> Column:
    distances = array(
        *(
            sum((x - c) * (x - c) for x, c in zip(features, centre))
            for centre in centres
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _standardized_logs(rfm: DataFrame) -> list[Column]:
    """Return a z-score expression for each log-transformed metric, skipping constant ones."""
    logs = [log1p(greatest(col(metric).cast("double"), lit(0.0))) for metric in METRICS]
    stats = rfm.agg(
        *(struct(F.min(log) < F.max(log), avg(log), stddev_pop(log)) for log in logs)
    ).first()
    return [
        (log - mean) / stddev
        for log, (varies, mean, stddev) in zip(logs, stats)
        if varies
    ]
