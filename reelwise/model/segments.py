"""User taste segmentation using k-means clustering of the model's user vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import distance, mean_vector
from reelwise.model.factors import FactorModel
from reelwise.operators.sizing import repartition_if_small
from reelwise.sources.scratch import ScratchFolder


def _fill_empty_segments(assignments: DataFrame, n_segments: int) -> DataFrame:
    """Reassign one distinct vector to each empty segment, as long as some segment has multiple distinct vectors."""
    while True:
        min_max_exprs = F.min("features").alias("low"), F.max("features").alias("high")
        segment_bounds = assignments.groupBy("segment").agg(*min_max_exprs).collect()
        empty_segments = set(range(n_segments)) - {
            row.segment for row in segment_bounds
        }
        candidates = [row.high for row in segment_bounds if row.low != row.high]
        if not empty_segments or not candidates:
            return assignments
        should_reassign = F.col("features") == F.lit(max(candidates)).cast(
            assignments.schema["features"].dataType
        )
        assignments = assignments.withColumn(
            "segment",
            F.when(should_reassign, min(empty_segments)).otherwise(F.col("segment")),
        )


def taste_segments(
    model: FactorModel, n_segments: int = 8, max_iterations: int = 50, seed: int = 42
) -> DataFrame:
    """Return each user's zero-based ``segment`` and ``distance`` to its centroid (the mean of its members' vectors)."""
    users = repartition_if_small(
        model.users.select(F.col("id").alias("user_id"), "features"), "user_id"
    )
    if model.users.isEmpty():
        return users.select(
            "user_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance")
        )

    points = users.withColumn("point", array_to_vector("features"))
    kmeans = KMeans(k=n_segments, maxIter=max_iterations, tol=1e-3, seed=seed)
    kmeans_model = (
        kmeans.setFeaturesCol("point").setPredictionCol("segment").fit(points)
    )
    assignments = ScratchFolder(users.sparkSession, "segments").keep(
        kmeans_model.transform(points).drop("point")
    )
    if sum(size > 0 for size in kmeans_model.summary.clusterSizes) < n_segments:
        assignments = _fill_empty_segments(assignments, n_segments)
    centroids = assignments.groupBy("segment").agg(
        mean_vector("features", model.rank).alias("centre")
    )
    with_centroids = assignments.join(F.broadcast(centroids), "segment")
    return with_centroids.select(
        "user_id",
        "segment",
        distance("features", "centre", model.rank).alias("distance"),
    )
