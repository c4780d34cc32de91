"""Cluster sources by climate with k-means so that anomaly thresholds can be set per cluster."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    when,
)

from gaugelake.sources.literals import literal_table
from gaugelake.sources.scratch import cached
from gaugelake.sources.stored_table import StoredTable

CLIMATE_SENSORS = ("temperature", "humidity", "pressure")
FEATURES = tuple(f"mean_{sensor}" for sensor in CLIMATE_SENSORS)

_SCALING_COLUMNS = {
    "sources": "bigint",
    "mean": "array<double>",
    "stddev": "array<double>",
}
_CENTRE_COLUMNS = {"cluster": "int", "centre": "array<double>"}

_POINTS_PER_TASK = 200_000
# Differences beyond this precision are floating-point noise caused by summation order.
_DECIMALS = 9
# Retry with the next seed only if a fit has an empty cluster or too much within-cluster variance.
_SEEDS = range(8)
_MAX_SPREAD_LEFT = 0.5


def compute_climate_features(curated: DataFrame) -> DataFrame:
    """Return the mean temperature, humidity and pressure of each source that has all three."""
    mean_cols = (
        avg(when(col("sensor_type") == sensor, col("value"))).alias(feature)
        for sensor, feature in zip(CLIMATE_SENSORS, FEATURES)
    )
    return curated.groupBy("source").agg(*mean_cols).dropna()


@dataclass(frozen=True)
class ClimateClusterModel:
    """K-means model whose cluster centres and feature scaling are persisted under ``path``."""

    spark: SparkSession
    path: str

    @property
    def scaling(self) -> StoredTable:
        """Single-row table with the mean and population standard deviation of each feature."""
        return StoredTable(self.spark, f"{self.path}/scaling", _SCALING_COLUMNS)

    @property
    def centres(self) -> StoredTable:
        """Table with one row per cluster, holding its centre in standardised units."""
        return StoredTable(self.spark, f"{self.path}/centres", _CENTRE_COLUMNS)

    def fit(self, features_df: DataFrame, num_clusters: int = 6) -> None:
        """Fit and persist ``num_clusters`` clusters, or one per distinct point if there are fewer.

        Raises ``ValueError`` and persists nothing if no fit has that many non-empty clusters and
        explains at least half of the variance.
        """
        scaling = features_df.agg(
            count("*").alias("sources"),
            array(*map(avg, FEATURES)).alias("mean"),
            array(*map(stddev_pop, FEATURES)).alias("stddev"),
        ).first()
        # K-means initialisation depends on partitioning and row order; fix both for determinism.
        points_df = (
            features_df.repartition(1 + scaling.sources // _POINTS_PER_TASK, "source")
            .sortWithinPartitions("source")
            .select(array(*_standardise_features(scaling)).alias("point"))
        )
        with cached(points_df):
            centres = [row.point for row in points_df.distinct().take(num_clusters + 1)]
            if len(centres) > num_clusters:
                total_sum_of_squares = scaling.sources * sum(
                    map(_has_variance, scaling.stddev)
                )
                centres = _fit_kmeans(points_df, num_clusters, total_sum_of_squares)
        self.scaling.create(literal_table(self.spark, [scaling], self.scaling.schema))
        centres_array = lit(sorted(centres)).cast("array<array<double>>")
        self.centres.create(
            self.spark.tvf.posexplode(centres_array).toDF(*_CENTRE_COLUMNS)
        )

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Add the ``cluster`` with the nearest stored centre. Also works for unseen sources."""
        scaled_features = _standardise_features(self.scaling.read().first())
        squared_distances = [
            sum(
                (feature - coord) ** 2
                for feature, coord in zip(scaled_features, centre)
            )
            for _, centre in sorted(self.centres.read().collect())
        ]
        distances_array = array(*squared_distances).cast("array<double>")
        nearest_cluster = (
            array_position(distances_array, array_min(distances_array)) - 1
        )
        return features_df.withColumn("cluster", nearest_cluster.cast("int"))


def _has_variance(stddev: float | None) -> bool:
    return stddev is not None and round(stddev, _DECIMALS) > 0


def _standardise_features(scaling: Row) -> list[Column]:
    return [
        (
            F.round((col(feature) - mean) / stddev, _DECIMALS)
            if _has_variance(stddev)
            else lit(0.0)
        )
        for feature, mean, stddev in zip(FEATURES, scaling.mean, scaling.stddev)
    ]


def _fit_kmeans(
    points_df: DataFrame, num_clusters: int, total_sum_of_squares: float
) -> list[list[float]]:
    """Return the centres of the first fit with no empty clusters and enough explained variance."""
    vectors_df = points_df.select(array_to_vector("point").alias("features"))
    for seed in _SEEDS:
        model = KMeans(k=num_clusters, seed=seed, initSteps=2 + seed, maxIter=300).fit(
            vectors_df
        )
        num_empty_clusters = num_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        unexplained_ratio = model.summary.trainingCost / total_sum_of_squares
        if not num_empty_clusters and unexplained_ratio <= _MAX_SPREAD_LEFT:
            return [centre.tolist() for centre in model.clusterCenters()]
    raise ValueError(
        f"none of {len(_SEEDS)} fits found {num_clusters} filled groups that leave at most "
        f"{_MAX_SPREAD_LEFT:.0%} of the spread; ask for more groups"
    )
