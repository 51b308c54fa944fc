"""Deterministic k-means whose result does not depend on partitioning.

MLlib seeds its centroids per partition, so the same data can give different results on another
Spark cluster. Here the centroids are initialised at evenly spaced ranks in a given sort order. Each
Lloyd iteration is one Spark aggregation, and only the ``k`` centroids are collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.frames import cached, create_local_df
from erario.operators.ranking import with_row_number
from erario.sources.tables import read_table, write_table

Centres = list[list[float]]

# Below this many points, task startup takes longer than the task's work in an iteration.
MIN_POINTS_PER_TASK = 20_000

MODEL_SCHEMA = (
    "features array<string>, means array<double>, deviations array<double>, "
    "centres array<array<double>>"
)


@dataclass(frozen=True)
class FeatureScaler:
    """Standardises features to mean 0 and variance 1; a constant feature becomes 0."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> FeatureScaler:
        """Compute the mean and population standard deviation of non-null features."""
        stddevs = [
            F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(0.0)
            for name in features
        ]
        means = [F.coalesce(F.avg(name), F.lit(0.0)) for name in features]
        return cls(list(features), *df.agg(F.array(*means), F.array(*stddevs)).first())

    @property
    def axes(self) -> list[str]:
        """The names of the scaled feature columns."""
        return [_feature_column_name(index) for index in range(len(self.features))]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the scaled feature columns."""
        scaled_cols = [
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        ]
        return df.withColumns(dict(zip(self.axes, scaled_cols)))


@dataclass(frozen=True)
class ClusterModel:
    """A fitted feature scaler and the centroids in scaled feature space, numbered from 1."""

    scaling: FeatureScaler
    centres: Centres

    def assign(self, df: DataFrame, measure_to: Centres | None = None) -> DataFrame:
        """Add the nearest centroid's ``centroid_id`` and ``distance``; ties go to the lowest id.

        ``measure_to`` overrides the centroid coordinates used for ``distance`` only.
        """
        squared_distances = _squared_distances(measure_to or self.centres)
        return (
            self.scaling.apply(df)
            .withColumn("_distances", _squared_distances(self.centres))
            .withColumn("centroid_id", _nearest_cluster("_distances"))
            .withColumn(
                "distance",
                F.sqrt(F.get(squared_distances, F.col("centroid_id").cast("int") - 1)),
            )
            .drop("_distances", *self.scaling.axes)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, overwriting any existing one."""
        row = (
            self.scaling.features,
            self.scaling.means,
            self.scaling.deviations,
            self.centres,
        )
        write_table(create_local_df(spark, [row], MODEL_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClusterModel:
        """Load a saved model."""
        *scaler_params, centroids = read_table(spark, path, MODEL_SCHEMA).first()
        return cls(FeatureScaler(*scaler_params), centroids)


@dataclass(frozen=True)
class KMeans:
    """Estimator that fits a :class:`ClusterModel`.

    Training converges when no point changes cluster. From iteration ``iterations`` on, it also
    stops once the fraction of reassigned points is at most ``unsettled_share``, and it always stops
    at ``max_iterations``. An empty cluster keeps its centroid, or with ``refill_empty`` is reseeded
    at the point farthest from its nearest centroid.
    """

    k: int = 5
    iterations: int = 20
    max_iterations: int = 200
    unsettled_share: float = 0.01
    refill_empty: bool = True

    def fit(
        self, df: DataFrame, features: Sequence[str], init_order: Sequence[str]
    ) -> tuple[ClusterModel, Centres]:
        """Return the model used for the final assignment, and the resulting cluster means.

        ``init_order`` must be a unique sort key. ``df`` is read several times and should be
        materialised or checkpointed.
        """
        scaler = FeatureScaler.fit(df, features)
        with cached(scaler.apply(df).select(*init_order, *scaler.axes)) as points_df:
            num_points = points_df.count()
            if num_points == 0:
                return ClusterModel(scaler, []), []
            initial_centroids = self._evenly_spaced(
                points_df, scaler.axes, init_order, num_points
            )
            features_df = points_df.select(*scaler.axes).coalesce(
                ceil(num_points / MIN_POINTS_PER_TASK)
            )
            centroids, means = self._iterate(features_df, initial_centroids, num_points)
        return ClusterModel(scaler, centroids), means

    def _evenly_spaced(
        self,
        points_df: DataFrame,
        feature_cols: Sequence[str],
        order: Sequence[str],
        num_points: int,
    ) -> Centres:
        """Return the middle point of each of ``k`` equal-sized buckets of the sorted points."""
        ranks = [
            (2 * bucket + 1) * num_points // (2 * self.k) + 1
            for bucket in range(self.k)
        ]
        seeds_df = with_row_number(points_df, order, "place").filter(
            F.col("place").isin(ranks)
        )
        points_by_rank = dict(
            seeds_df.select("place", F.array(*feature_cols)).collect()
        )
        return [points_by_rank[rank] for rank in ranks]

    def _iterate(
        self, points_df: DataFrame, initial_centroids: Centres, num_points: int
    ) -> tuple[Centres, Centres]:
        centroids, means = [], initial_centroids
        for iteration in range(1, self.max_iterations + 1):
            means_by_id, num_reassigned = _compute_cluster_means(
                points_df, means, earlier=centroids
            )
            centroids = means
            if self.refill_empty and len(means_by_id) < self.k:
                empty_ids = [
                    cluster_id
                    for cluster_id in range(1, self.k + 1)
                    if cluster_id not in means_by_id
                ]
                reseeded = dict(
                    zip(
                        empty_ids,
                        _find_farthest_points(points_df, centroids, len(empty_ids)),
                    )
                )
            else:
                reseeded = {}
            means = [
                (means_by_id | reseeded).get(i, centroid)
                for i, centroid in enumerate(centroids, start=1)
            ]
            max_reassigned = (
                self.unsettled_share * num_points if iteration >= self.iterations else 0
            )
            if num_reassigned <= max_reassigned and not reseeded:
                break
        return centroids, means


def _feature_column_name(index: int) -> str:
    return f"_axis{index}"


def _squared_distances(centroids: Centres) -> Column:
    """Return an array of a point's squared Euclidean distances to the centroids.

    The centroids are passed as a single literal rather than inlined in the generated code, so
    every iteration reuses the code that Spark compiled for the first.
    """
    dimensions = range(len(centroids[0]) if centroids else 0)
    squared_diffs = [
        f"pow({_feature_column_name(index)} - centre[{index}], 2)"
        for index in dimensions
    ]
    centroids_sql = f"from_json('{json.dumps(centroids)}', 'array<array<double>>')"
    return F.expr(
        f"transform({centroids_sql}, centre -> {' + '.join(['0D', *squared_diffs])})"
    )


def _nearest_cluster(distances_col: str) -> Column:
    """Return the 1-based id of the nearest centroid; ties go to the lowest id."""
    return F.expr(f"array_position({distances_col}, array_min({distances_col}))")


def _compute_cluster_means(
    points_df: DataFrame, centroids: Centres, earlier: Centres
) -> tuple[dict[int, list[float]], int]:
    """Return each non-empty cluster's mean and the count of points reassigned since ``earlier``."""
    distances = {
        "now": _squared_distances(centroids),
        "before": _squared_distances(earlier),
    }
    mean = F.expr(
        f"array({', '.join(f'avg({column})' for column in points_df.columns)})"
    )
    num_reassigned = F.count_if(
        ~_nearest_cluster("now").eqNullSafe(_nearest_cluster("before"))
    )
    clusters = (
        points_df.withColumns(distances)
        .groupBy(_nearest_cluster("now"))
        .agg(mean, num_reassigned)
        .collect()
    )
    return {cluster_id: mean for cluster_id, mean, _ in clusters}, sum(
        count for *_, count in clusters
    )


def _find_farthest_points(
    points_df: DataFrame, centroids: Centres, limit: int
) -> Centres:
    """Return up to ``limit`` points farthest from their nearest centroid, at non-zero distance."""
    distances_df = points_df.withColumn(
        "gap", F.array_min(_squared_distances(centroids))
    )
    farthest_df = (
        distances_df.filter(F.col("gap") > 1e-18)
        .orderBy(F.desc("gap"), *points_df.columns)
        .limit(limit)
    )
    return [list(row) for row in farthest_df.drop("gap").collect()]
