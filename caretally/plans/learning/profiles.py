"""Similarity search and clustering of facilities by procedure mix."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.functions.measures import array_sum
from caretally.model import FACILITY, PROCEDURE
from caretally.operators import neighbours
from caretally.operators.star import Star
from caretally.reports import report
from caretally.sources.literals import literal_array
from caretally.sources.scratch import materialize
from caretally.sources.tables import read_star

CODE = FACILITY.code
NUM_PEERS = 5
NUM_CLUSTERS = 8

_PROFILES_PER_TASK = 50_000
_MIN_TASKS = 8


def _build_procedure_mix(star: Star, level: str) -> tuple[DataFrame, int]:
    """Return each facility's ``total`` by feature index (``axis``), and the number of features.

    Each distinct code in the ``level`` column is one feature. The codes are collected from the
    procedure catalogue, which does not grow with the data.
    """
    procedures = star[PROCEDURE].where(F.col(level).isNotNull())
    codes = sorted(code for (code,) in procedures.select(level).distinct().collect())
    feature_index = (
        F.array_position(literal_array(codes, "string"), F.col(level)) - 1
    ).cast("int")
    indexed_star = star.attended().replace(
        PROCEDURE, procedures.withColumn("axis", feature_index)
    )
    return indexed_star.totals(CODE, "axis", over=[FACILITY, PROCEDURE]).drop(
        "facts"
    ), len(codes)


def find_peers(star: Star, num_peers: int = NUM_PEERS) -> DataFrame:
    """Find each facility's nearest neighbours by cosine similarity of quantities per subgroup."""
    totals, num_features = _build_procedure_mix(star, "cod_subgrupo")
    peers = neighbours.find_nearest_neighbours(
        totals.toDF("id", "axis", "amount"), num_features, num_peers
    )
    return peers.withColumnsRenamed({"id": CODE, "peer": "peer_codigo"})


def cluster_facilities(
    star: Star, num_clusters: int = NUM_CLUSTERS, seed: int = 1
) -> DataFrame:
    """Cluster facilities with k-means on each procedure group's share of their total quantity.

    Clusters are numbered from largest to smallest. ``distance`` is the squared distance from a
    facility to its cluster centroid.
    """
    totals, num_features = _build_procedure_mix(star, "cod_grupo")
    indices = F.sequence(F.lit(0), F.lit(num_features - 1))
    shares = F.transform(
        indices, lambda i: F.zeroifnull(F.try_element_at("parts", i)) / F.col("total")
    )
    profiles = materialize(
        totals.groupBy(CODE)
        .agg(
            F.sum("total").alias("total"),
            F.map_from_entries(F.collect_list(F.struct("axis", "total"))).alias(
                "parts"
            ),
        )
        .select(CODE, "total", shares.alias("profile"))
    )
    clustered = materialize(_with_cluster_label(profiles, num_clusters, seed))
    centroid = F.array(
        *[F.avg(F.col("profile")[i]) for i in range(max(num_features, 1))]
    )
    cluster_stats = clustered.groupBy("label").agg(
        F.count("*").alias("size"),
        F.min(CODE).alias("first_code"),
        centroid.alias("mean"),
    )
    # Safe to collect to the driver: there are at most ``num_clusters`` rows.
    sorted_stats = cluster_stats.toArrow().sort_by(
        [("size", "descending"), ("first_code", "ascending")]
    )
    clusters = sorted_stats.append_column(
        "cluster_no", pa.array(range(len(sorted_stats)), pa.int32())
    )
    distance = array_sum(
        F.zip_with("profile", "mean", lambda x, mean: F.pow(x - mean, 2))
    )
    with_centroids = clustered.join(
        F.broadcast(clustered.sparkSession.createDataFrame(clusters)), "label"
    )
    return with_centroids.select(
        CODE, "total", "cluster_no", distance.alias("distance")
    )


def _with_cluster_label(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    num_facilities = profiles.count()
    if not num_facilities:
        return profiles.withColumn("label", F.lit(0))
    features = profiles.withColumn("features", array_to_vector("profile"))
    # K-means samples initial centroids by position, so partitioning and order must be deterministic.
    num_partitions = max(_MIN_TASKS, math.ceil(num_facilities / _PROFILES_PER_TASK))
    training_df = features.repartition(num_partitions, CODE).sortWithinPartitions(CODE)
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, predictionCol="label").fit(
        training_df
    )
    return model.transform(features).drop("features")


@report
def similar_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five peers with a similar procedure mix for each facility, for benchmarking.

    ``similarity`` is the exact cosine similarity of the two facilities' quantities by subgroup. The
    search is approximate, so a slightly closer peer may exist.
    """
    return find_peers(read_star(spark, data_dir))


@report
def facility_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facilities into eight types by their mix of procedure groups.

    Returns one row per facility code, using positive quantities only. Profiles are normalized, so
    facility size has no effect. A large ``distance`` marks an outlier that fits no cluster well.
    """
    return cluster_facilities(read_star(spark, data_dir))
