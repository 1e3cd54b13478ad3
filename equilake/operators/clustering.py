"""K-means clustering that guarantees no empty clusters."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, lit, struct

from equilake.session import materialize

_Point = Sequence[float]


def with_clusters(
    df: DataFrame, feature_cols: Sequence[str], k: int, output_col: str, seed: int = 1
) -> DataFrame:
    """Add a zero-based cluster ID, using `k` clusters or one per distinct point if there are fewer."""
    point = array(*feature_cols)
    points = materialize(
        df.groupBy(point.alias("point")).agg(count("*").alias("weight"))
    )
    centroids = sorted(row.point for row in points.take(k + 1))
    if len(centroids) > k:
        vectors = points.withColumn("features", array_to_vector(col("point")))
        model = KMeans(k=k, seed=seed, weightCol="weight", tol=1e-3).fit(vectors)
        centroids = fill_empty_clusters(
            points, [c.tolist() for c in model.clusterCenters()], k
        )
    cluster_id = _nearest_centre(point, centroids)["number"] if centroids else lit(0)
    return df.withColumn(output_col, cluster_id)


def fill_empty_clusters(
    points: DataFrame, centroids: list[_Point], k: int
) -> list[_Point]:
    """Reseed empty clusters with the `point` farthest from its centroid, until `k` are non-empty.

    `points` must contain at least `k` distinct points.
    """
    while True:
        clusters = (
            points.select(
                "point", _nearest_centre(col("point"), centroids).alias("nearest")
            )
            .groupBy("nearest.number")
            .agg(F.max(struct("nearest.distance", "point")).alias("farthest"))
            .collect()
        )
        centroids = [
            centroids[cluster_id]
            for cluster_id in sorted(row.number for row in clusters)
        ]
        if len(centroids) == k:
            return centroids
        centroids.append(max(row.farthest for row in clusters).point)


def _nearest_centre(point: Column, centroids: Sequence[_Point]) -> Column:
    candidates = [
        struct(
            sum((point[dim] - value) ** 2 for dim, value in enumerate(centroid)).alias(
                "distance"
            ),
            lit(cluster_id).alias("number"),
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    return array_min(array(*candidates))
