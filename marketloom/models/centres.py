"""The geometric median of each zip prefix, as a centre that is robust to outliers.

A prefix can have arbitrarily many points, so they are never collected in one task. Instead they are
aggregated into a log-polar grid around an initial estimate. This bounds the number of cells per
prefix, which makes Weiszfeld's algorithm cheap.

Replacing points with their cell centroid can only reduce the total distance, so the optimum over
the cells is a lower bound on the optimum over the points. A centre has converged once its true
total is within the tolerance of that bound. Other prefixes are regridded around their new centre.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    atan2,
    avg,
    col,
    collect_list,
    concat,
    count,
    floor,
    greatest,
    hypot,
    least,
    lit,
    log,
    percentile_approx,
    sequence,
    struct,
    when,
)

from marketloom.functions.columns import alias_columns
from marketloom.functions.numeric import is_finite
from marketloom.operators.frames import union_all
from marketloom.sources.scratch import materialize
from marketloom.warehouse.dimensions import ZIP

# A cell spans this many radians, and this fraction of its distance from the estimate. Distances are
# clamped to the two bounds, in degrees, so a prefix has at most 231 rings of 64 cells.
CELL_SIZE = 0.1
NEAREST, FARTHEST = 1e-7, 1e3

MAX_GRIDS = 20
MAX_STEPS = 1000

# Weiszfeld's algorithm stops when the gradient norm falls to this fraction of the total weight.
_BALANCE = 5e-4


def median_centres(geolocation: DataFrame, tolerance: float = 0.008) -> DataFrame:
    """Compute a centre per prefix whose total distance is within ``tolerance`` of the minimum.

    Latitude and longitude are treated as planar coordinates.
    """
    points = geolocation.select(
        ZIP, col("geolocation_lat").alias("lat"), col("geolocation_lng").alias("lng")
    ).filter(col(ZIP).isNotNull() & is_finite("lat") & is_finite("lng"))
    estimates = materialize(
        points.groupBy(ZIP).agg(
            percentile_approx("lat", 0.5, 100).alias("centre_lat"),
            percentile_approx("lng", 0.5, 100).alias("centre_lng"),
        )
    )

    converged = []
    has_converged = (
        col("mean_distance") <= col("lower_bound") * (1 + tolerance) + 5 * NEAREST
    )
    for _ in range(MAX_GRIDS):
        centres = materialize(
            _solve_geometric_medians(_aggregate_grid_cells(points, estimates))
        )
        evaluated = materialize(_evaluate_centres(points, centres))
        converged.append(evaluated.filter(has_converged))
        estimates = evaluated.filter(~has_converged).select(
            ZIP, "centre_lat", "centre_lng"
        )
        if estimates.isEmpty():
            return union_all(converged).drop("lower_bound")
    raise RuntimeError(
        f"some centres are not within {tolerance} after {MAX_GRIDS} grids"
    )


def _with_centre(points: DataFrame, centres: DataFrame) -> DataFrame:
    # Spark won't split a skewed join key if a later aggregation reuses the join's partitioning, so
    # replace the prefix with a computed copy.
    return points.join(centres, ZIP).withColumn(ZIP, concat(ZIP, lit("")))


def _centre_offsets() -> tuple[Column, Column]:
    return col("lat") - col("centre_lat"), col("lng") - col("centre_lng")


def _aggregate_grid_cells(points: DataFrame, estimates: DataFrame) -> DataFrame:
    """Return each prefix's non-empty grid cells with their point counts and mean offsets."""
    north, east = _centre_offsets()
    distance = least(greatest(hypot(north, east), lit(NEAREST)), lit(FARTHEST))
    ring = floor(log(distance) / CELL_SIZE)
    sector = floor(atan2(north, east) / CELL_SIZE)
    return (
        _with_centre(points, estimates)
        .groupBy(*estimates.columns, ring, sector)
        .agg(*alias_columns(n=count("*"), north=avg(north), east=avg(east)))
        .groupBy(*estimates.columns)
        .agg(
            collect_list(struct("n", "north", "east")).alias("cells"),
            F.sum("n").alias("n"),
        )
    )


def _solve_geometric_medians(grids: DataFrame) -> DataFrame:
    """Compute each grid's geometric median and a lower bound on the minimum mean distance."""
    initial_state = struct(
        *alias_columns(
            north=lit(0.0), east=lit(0.0), imbalance=lit(1.0), distance=lit(0.0)
        )
    )
    solution = aggregate(
        sequence(lit(1), lit(MAX_STEPS)),
        initial_state,
        lambda acc, _: when(acc["imbalance"] <= _BALANCE, acc).otherwise(
            _weiszfeld_step(acc)
        ),
    )
    # The optimum is at most twice the mean distance away, and the objective is convex.
    lower_bound = col("found.distance") * (1 - 2 * col("found.imbalance"))
    return grids.withColumn("found", solution).select(
        ZIP,
        (col("centre_lat") + col("found.north")).alias("centre_lat"),
        (col("centre_lng") + col("found.east")).alias("centre_lng"),
        lower_bound.alias("lower_bound"),
    )


def _weiszfeld_step(at: Column) -> Column:
    """Return the mean of the cells weighted by inverse distance from ``at``.

    The result also holds the normalized gradient norm and mean distance evaluated at ``at``.
    """

    def add_cell(acc: Column, cell: Column) -> Column:
        distance = hypot(cell["north"] - at["north"], cell["east"] - at["east"])
        weight = cell["n"] / greatest(distance, lit(NEAREST))
        return struct(
            *alias_columns(
                north=acc["north"] + weight * cell["north"],
                east=acc["east"] + weight * cell["east"],
                pull=acc["pull"] + weight,
                distance=acc["distance"] + cell["n"] * distance,
            )
        )

    def update_estimate(acc: Column) -> Column:
        north = acc["north"] / acc["pull"]
        east = acc["east"] / acc["pull"]
        grad_norm = acc["pull"] * hypot(north - at["north"], east - at["east"])
        n = col("n")
        return struct(
            *alias_columns(
                north=north,
                east=east,
                imbalance=grad_norm / n,
                distance=acc["distance"] / n,
            )
        )

    zero = struct(
        *(lit(0.0).alias(name) for name in ("north", "east", "pull", "distance"))
    )
    return aggregate("cells", zero, add_cell, update_estimate)


def _evaluate_centres(points: DataFrame, centres: DataFrame) -> DataFrame:
    return (
        _with_centre(points, centres)
        .groupBy(*centres.columns)
        .agg(
            count("*").alias("n_points"),
            avg(hypot(*_centre_offsets())).alias("mean_distance"),
        )
        .select(
            ZIP, "n_points", "centre_lat", "centre_lng", "mean_distance", "lower_bound"
        )
    )
