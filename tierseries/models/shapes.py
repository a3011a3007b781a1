"""Cluster storms by their decline and recovery profile, using k-means on normalised readings."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierseries.functions.times import from_epoch_hour
from tierseries.operators.storms import join_readings_to_onsets, find_storm_onsets
from tierseries.scratch import checkpointed
from tierseries.sizing import repartition_by_row_count

SHAPE_HOURS = 48
N_CLUSTERS = 4

_SEEDS = range(10)


def extract_storm_shapes(readings: DataFrame, n_hours: int = SHAPE_HOURS) -> DataFrame:
    """Return each storm's first ``n_hours`` readings divided by their minimum, if gap-free."""
    ordered_values = F.sort_array(F.collect_list(F.struct("offset_hours", "value_nt")))[
        "value_nt"
    ]
    onsets = checkpointed(find_storm_onsets(readings))
    storm_readings = join_readings_to_onsets(
        readings, onsets, before=0, after=n_hours - 1
    )
    return (
        repartition_by_row_count(
            storm_readings, onsets.count() * n_hours, "series_id", "onset"
        )
        .groupBy("series_id", "onset")
        .agg(F.min("value_nt").alias("min_nt"), ordered_values.alias("course"))
        .filter(F.size("course") == n_hours)
        .select(
            "series_id",
            from_epoch_hour("onset").alias("onset_ts"),
            "min_nt",
            F.transform("course", lambda value: value / F.col("min_nt")).alias("shape"),
        )
    )


def cluster_shapes(
    shapes: DataFrame, n_clusters: int = N_CLUSTERS, max_iterations: int = 1000
) -> DataFrame:
    """Add ``cluster_no``, numbering clusters from the shortest-lived profile to the longest.

    Every cluster is non-empty if there are enough distinct shapes. A poor initialisation can leave
    one empty, especially with many duplicate shapes; the fit is then retried with a new seed and
    more initialisation steps. A fit that has not converged within ``max_iterations`` is also
    retried, and is never returned.
    """
    shapes = checkpointed(shapes)
    effective_k = _count_distinct_shapes(shapes.select("shape"), n_clusters)
    if effective_k < 2:
        return shapes.withColumn("cluster_no", F.lit(0))
    features_df = shapes.withColumn("features", array_to_vector("shape"))
    for seed in _SEEDS:
        model = KMeans(
            k=effective_k, seed=seed, initSteps=2 + seed, maxIter=max_iterations
        ).fit(features_df)
        if model.summary.numIter < max_iterations and all(model.summary.clusterSizes):
            centroid_sums = [centroid.sum() for centroid in model.clusterCenters()]
            cluster_ranks = F.lit(np.argsort(np.argsort(centroid_sums)).tolist())
            cluster_no = cluster_ranks[F.col("prediction")].alias("cluster_no")
            return model.transform(features_df).select(*shapes.columns, cluster_no)
    raise RuntimeError(
        f"no start settled on {effective_k} filled clusters in {max_iterations} rounds"
    )


def _count_distinct_shapes(shapes: DataFrame, limit: int) -> int:
    """Count distinct shapes up to ``limit``, one at a time so no task holds them all in memory."""
    for n_found in range(limit):
        if (row := shapes.first()) is None:
            return n_found
        shapes = shapes.filter(F.col("shape") != F.lit(row.shape))
    return limit
