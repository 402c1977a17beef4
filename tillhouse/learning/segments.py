"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.customers import RFM_MEASURES
from tillhouse.operators.placement import checkpoint, materialize, shuffle_partitions

# Training stops once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01
_MAX_ITERATIONS = 50

Centroid = list[float]


def assign_customer_segments(
    measures: DataFrame, k: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers into ``k`` segments and add a ``segment`` column, numbered from 1 by ascending sales.

    The features are the three RFM measures, transformed with ln(1 + x) and standardised. Every segment is
    non-empty unless there are fewer than ``k`` distinct feature vectors.
    """
    customers = materialize(measures)
    log_measures = [
        F.log1p(F.zeroifnull(F.col(name).cast("double"))) for name in RFM_MEASURES
    ]
    moments = customers.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x)) for x in log_measures)
    ).first()
    if not any(std for _, std in moments):
        return customers.withColumn("segment", F.lit(1))
    features = [
        (x - mean) / std if std else F.lit(0.0)
        for x, (mean, std) in zip(log_measures, moments, strict=True)
    ]
    centroids = _ensure_nonempty_clusters(
        customers, features, _fit_kmeans(customers, features, k, seed), k
    )
    return customers.withColumn(
        "segment", _find_nearest_centroid(features, centroids)["centre"] + 1
    )


def _fit_kmeans(
    customers: DataFrame, features: Sequence[Column], k: int, seed: int
) -> list[Centroid]:
    # Initial centroids are sampled by row position, so partitioning and row order must be deterministic.
    num_partitions = shuffle_partitions(customers.sparkSession)
    sorted_customers = customers.repartition(
        num_partitions, "customer_no"
    ).sortWithinPartitions("customer_no")
    vectors = checkpoint(
        sorted_customers.select(array_to_vector(F.array(*features)).alias("features"))
    )
    # The default solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=k,
        seed=seed,
        tol=_CONVERGENCE_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
        solver="row",
    ).fit(vectors)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _ensure_nonempty_clusters(
    customers: DataFrame, features: Sequence[Column], centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Return the centroids of non-empty clusters, ordered by each cluster's mean sales feature.

    k-means can return too few clusters or empty ones. The point farthest from its centroid then seeds a new cluster.
    """
    while True:
        nearest = _find_nearest_centroid(features, centroids)
        clusters = customers.groupBy(nearest["centre"].alias("centre")).agg(
            F.avg(features[-1]).alias("sales"),
            F.max(
                F.struct(
                    nearest["distance"].alias("distance"),
                    F.array(*features).alias("point"),
                )
            ).alias("outermost"),
        )
        # Safe to collect: at most one row per centroid.
        nonempty_clusters = sorted(
            clusters.collect(), key=lambda cluster: (cluster.sales, cluster.centre)
        )
        centroids = [centroids[cluster.centre] for cluster in nonempty_clusters]
        farthest = max(cluster.outermost for cluster in nonempty_clusters)
        if len(centroids) == k or farthest.distance == 0:
            return centroids
        centroids.append(farthest.point)


def _find_nearest_centroid(
    features: Sequence[Column], centroids: Sequence[Centroid]
) -> Column:
    """Return a struct with the nearest centroid's squared ``distance`` and index (``centre``).

    Ties are broken by centroid coordinates, so cluster membership does not depend on the order of the centroids.
    """

    def distance_struct(index: int, centroid: Centroid) -> Column:
        distance = sum(
            (value - coordinate) ** 2
            for value, coordinate in zip(features, centroid, strict=True)
        )
        return F.struct(
            distance.alias("distance"),
            F.lit(centroid).alias("position"),
            F.lit(index).alias("centre"),
        )

    return F.array_min(
        F.array(
            *(
                distance_struct(index, centroid)
                for index, centroid in enumerate(centroids)
            )
        )
    )
