"""Vector quantisation with k-means clustering."""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerline.learning.sampling import SEED
from ledgerline.session import cached, materialise

DEFAULT_NUM_CLUSTERS = 16
INITIAL_ITERATIONS = 12
MAX_STEPS = 1000
# Keep partitions small until there are enough to use all cores, then let them grow to full size.
SMALL_PARTITIONS = 64
VALUES_PER_SMALL_PARTITION = 100_000
VALUES_PER_FULL_PARTITION = 16_000_000
# Centres have converged when moving them to the cluster means would reduce the cost by at most this fraction.
CONVERGENCE_TOLERANCE = 0.005


def select_valid_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    """Select finite vectors of the most common length, partitioned and sorted by key.

    Partitioning is independent of the input file layout, so the same rows always produce the same clusters.
    """
    vector = F.col(vector_col).cast("array<double>")
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    is_finite = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    valid_df = df.filter(has_no_nulls & is_finite).select(
        key_col, vector.alias("vector")
    )
    length_counts_df = valid_df.groupBy(F.size("vector").alias("length")).count()
    length, count = length_counts_df.orderBy(F.desc("count"), "length").first() or (
        1,
        1,
    )
    n_values = length * count
    n_partitions = math.ceil(
        max(
            min(n_values / VALUES_PER_SMALL_PARTITION, SMALL_PARTITIONS),
            n_values / VALUES_PER_FULL_PARTITION,
        )
    )
    return (
        valid_df.filter(F.size("vector") == length)
        .repartition(n_partitions, key_col)
        .sortWithinPartitions(key_col)
    )


def quantise(
    df: DataFrame, key_col: str, vector_col: str, n_clusters: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Cluster the valid vectors and return each one's ``cluster_no``, ``centre`` and ``squared_distance``."""
    valid_df = materialise(select_valid_vectors(df, key_col, vector_col))
    with cached(valid_df) as vectors_df:
        centres = (
            np.zeros((1, 1))
            if vectors_df.isEmpty()
            else fit_centres(vectors_df, n_clusters)
        )
    return assign_nearest_centres(valid_df, key_col, centres)


def assign_nearest_centres(
    vectors_df: DataFrame, key_col: str, centres: np.ndarray
) -> DataFrame:
    """Return the nearest ``centre`` for each key, with its ``cluster_no`` and ``squared_distance``."""
    assigned_df = vectors_df.select(
        key_col, nearest(F.col("vector"), centres).alias("nearest")
    ).select(key_col, "nearest.*")
    centre_lookup = F.from_json(F.lit(str(centres.tolist())), "array<array<double>>")
    return assigned_df.select(
        key_col,
        "cluster_no",
        centre_lookup[F.col("cluster_no")].alias("centre"),
        "squared_distance",
    )


def fit_centres(vectors_df: DataFrame, n_clusters: int) -> np.ndarray:
    """Fit ``n_clusters`` converged centres with no empty clusters, capped at one per distinct vector.

    Spark's k-means guarantees neither convergence nor non-empty clusters, so its result is checked and refined.
    Each step moves the centres to the cluster means and initialises missing centres from the vectors farthest
    from their assigned centre, which always lowers the cost.
    """
    features_df = vectors_df.select(array_to_vector(F.col("vector")).alias("features"))
    centres = np.array(
        KMeans(k=n_clusters, seed=SEED, maxIter=INITIAL_ITERATIONS)
        .fit(features_df)
        .clusterCenters()
    )
    for _ in range(MAX_STEPS):
        clusters = _describe_clusters(vectors_df, centres)
        means = np.array([cluster.mean for cluster in clusters])
        squared_shifts = np.square(
            means - centres[[cluster.cluster_no for cluster in clusters]]
        ).sum(axis=1)
        cost_reduction = squared_shifts @ [cluster.members for cluster in clusters]
        needs_update = cost_reduction > CONVERGENCE_TOLERANCE * sum(
            cluster.cost for cluster in clusters
        )
        outliers = sorted(
            (
                cluster.farthest
                for cluster in clusters
                if cluster.is_mixed and cluster.cost > 0
            ),
            reverse=True,
        )
        new_centres = [
            outlier.vector for outlier in outliers[: n_clusters - len(clusters)]
        ]
        if len(clusters) == len(centres) and not new_centres and not needs_update:
            return centres
        centres = np.array([*means, *new_centres])
    raise RuntimeError(f"the centres did not settle in {MAX_STEPS} steps")


def _describe_clusters(vectors_df: DataFrame, centres: np.ndarray) -> list[Row]:
    """Collect statistics for each non-empty cluster. The mean of identical vectors has no rounding error."""
    has_distinct_vectors = F.min("vector") != F.max("vector")
    mean = vector_to_array(Summarizer.mean(array_to_vector(F.col("vector"))))
    assigned_df = vectors_df.withColumn("nearest", nearest(F.col("vector"), centres))
    stats_df = assigned_df.groupBy("nearest.cluster_no").agg(
        F.count("*").alias("members"),
        has_distinct_vectors.alias("is_mixed"),
        F.when(has_distinct_vectors, mean).otherwise(F.min("vector")).alias("mean"),
        F.sum("nearest.squared_distance").alias("cost"),
        F.max(F.struct("nearest.squared_distance", "vector")).alias("farthest"),
    )
    return sorted(stats_df.collect())


def nearest(vector: Column, centres: np.ndarray) -> Column:
    """Return the nearest centre's ``cluster_no`` and ``squared_distance``. Ties go to the lowest ``cluster_no``."""

    @F.arrow_udf("struct<cluster_no: int, squared_distance: double>")
    def find_nearest_centre(vectors: pa.Array) -> pa.Array:
        points = vectors.flatten().to_numpy().reshape(len(vectors), centres.shape[1])
        distances = np.stack(
            [np.square(points - centre).sum(axis=1) for centre in centres]
        )
        columns = [
            pa.array(distances.argmin(axis=0), pa.int32()),
            pa.array(distances.min(axis=0)),
        ]
        return pa.StructArray.from_arrays(columns, ["cluster_no", "squared_distance"])

    return find_nearest_centre(vector)
