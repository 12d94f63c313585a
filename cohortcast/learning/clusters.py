"""K-means clustering of segments by revenue curve."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    lit,
    when,
    zip_with,
)

from cohortcast.config import LEVELS, Cadence
from cohortcast.functions.curves import array_of, curve_total, lifetime
from cohortcast.functions.keys import all_not_null
from cohortcast.runtime import materialize


def _with_distances(assignments: DataFrame, length: int) -> DataFrame:
    """Add `distance`: the squared Euclidean distance from each curve to its cluster centroid."""
    # One row per cluster, so small enough to broadcast.
    centroids = assignments.groupBy("cluster").agg(
        array_of("avg(curve[{0}])", range(length)).alias("centre")
    )
    sq_err = zip_with(
        "curve", "centre", lambda rate, mean: (rate - mean) * (rate - mean)
    )
    return (
        assignments.join(broadcast(centroids), "cluster")
        .withColumn("distance", curve_total(sq_err))
        .drop("centre")
    )


def reseed_empty_clusters(
    assignments: DataFrame, families: int, length: int
) -> DataFrame:
    """Reseed each empty cluster with the curve farthest from its current centroid.

    Curves are only taken from clusters with more than one distinct curve; reseeding stops when there are none.
    """
    nonempty_ids = {
        row.cluster for row in assignments.select("cluster").distinct().collect()
    }
    for empty_id in sorted(set(range(families)) - nonempty_ids):
        splittable = (
            assignments.groupBy("cluster")
            .agg(count_distinct("curve").alias("kinds"))
            .filter("kinds > 1")
        )
        candidates = _with_distances(assignments, length).join(
            broadcast(splittable), "cluster"
        )
        if not (farthest := candidates.orderBy(desc("distance"), "curve").first()):
            break
        updated_cluster = when(col("curve") == lit(farthest.curve), empty_id).otherwise(
            col("cluster")
        )
        assignments = assignments.withColumn("cluster", updated_cluster)
    return assignments


def cluster_curves(
    subscribers: DataFrame, cadence: Cadence, families: int = 5, seed: int = 0
) -> DataFrame:
    """Group segments into `families` clusters using k-means on their completed first-year curves.

    Segments are weighted equally, regardless of size. `distance` is the squared Euclidean distance from a segment's
    curve to the centroid of its `cluster`.
    """
    first_col = cadence.first_payment
    later_cols = cadence.payment_columns[1:]
    curve = array_of(f"coalesce(sum({{0}}), 0D) / sum({first_col})", later_cols)
    curves = materialize(
        subscribers.filter(
            all_not_null([*LEVELS, cadence.last_payment]) & (col(first_col) > 0)
        )
        .groupBy(*LEVELS)
        .agg(count("*").alias("subscribers"), curve.alias("curve"))
        .withColumn("features", array_to_vector(col("curve")))
    )
    if curves.isEmpty():
        assignments = curves.withColumn("cluster", lit(0))
    else:
        assignments = (
            KMeans(k=families, seed=seed, predictionCol="cluster")
            .fit(curves)
            .transform(curves)
        )
    return _with_distances(
        reseed_empty_clusters(assignments, families, len(later_cols)), len(later_cols)
    ).select(
        *LEVELS,
        "subscribers",
        lifetime("curve").alias("lifetime"),
        "cluster",
        "distance",
    )
