"""Test the clustering jobs against a NumPy implementation of Lloyd's algorithm."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from erario.frames import create_local_df
from erario.operators.kmeans import ClusterModel, KMeans
from erario.plans.ml import jobs
from tests.support.tables import assert_same_rows, collect_rows, run_sql_spec

FEATURE_COLUMNS = ("avg_budget", "avg_execution", "avg_exec_rate", "avg_yoy_change")


@pytest.fixture(scope="module")
def agencies(source_dir) -> list[dict]:
    features = run_sql_spec(source_dir, "agency_features")
    return sorted(features, key=lambda row: (row["avg_budget"], row["inciso"]))


def standardize_features(agencies: list[dict]) -> np.ndarray:
    points = np.array([list(row.values()) for row in agencies], dtype=float)
    stddev = points.std(axis=0)
    return (points - points.mean(axis=0)) / np.where(stddev > 0, stddev, 1)


def assign_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)


def run_kmeans(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return cluster IDs and centroid distances after 20 iterations from fixed initial centroids."""
    centroids = points[[(2 * j - 1) * len(points) // 10 for j in range(1, 6)]]
    for _ in range(20):
        assignments = assign_nearest_centroids(points, centroids)
        for j in set(assignments):
            centroids[j] = points[assignments == j].mean(axis=0)
    return assignments + 1, np.linalg.norm(points - centroids[assignments], axis=1)


def test_deterministic_clusters_match_reference(spark, source_dir, agencies):
    cluster_ids, distances = (
        run_kmeans(standardize_features(agencies)) if agencies else ([], [])
    )
    expected = [
        {
            "inciso": row["inciso"],
            "centroid_id": int(cluster_id),
            "distance": float(distance),
        }
        for row, cluster_id, distance in zip(agencies, cluster_ids, distances)
    ]
    assert_same_rows(jobs.agency_clusters_repeatable(spark, source_dir), expected)


def build_cluster_profile(cluster_id: int, members: list[dict]) -> dict:
    def sort_key(row):
        name = row["denominacion_inciso"]
        return -row["avg_budget"], row["inciso"], name is not None, name or ""

    top_members = sorted(members, key=sort_key)[:5]
    labels = [
        f"{row['inciso']}-{(row['denominacion_inciso'] or '')[:30]}"
        for row in top_members
    ]
    means = {
        f"mean_{measure}": float(np.mean([row[f"avg_{measure}"] for row in members]))
        for measure in ("budget", "exec_rate", "yoy_change")
    }
    return {
        "centroid_id": cluster_id,
        "member_count": len(members),
        "agency_count": len({row["inciso"] for row in members}),
        **means,
        "leading_members": ", ".join(labels),
        "more_members": max(len(members) - 5, 0),
    }


def test_clustering_converges_and_outputs_members_profiles_and_chart(
    spark, source_dir, agencies, tmp_path
):
    profiles_df = jobs.agency_cluster_profiles(
        spark, source_dir, model_dir=str(tmp_path)
    )
    members = collect_rows(spark.read.parquet(f"{tmp_path}/agency_clusters"))
    cluster_by_agency = {row["inciso"]: row["centroid_id"] for row in members}

    facts = run_sql_spec(source_dir, "fct_budget_execution")
    agency_names = {(row["inciso"], row["denominacion_inciso"]) for row in facts}
    features = {
        row["inciso"]: {name: row[name] for name in FEATURE_COLUMNS} for row in agencies
    }
    expected = [
        dict(
            features[code],
            inciso=code,
            denominacion_inciso=name,
            centroid_id=cluster_by_agency[code],
        )
        for code, name in agency_names
        if code in features
    ]
    assert_same_rows(members, expected)
    assert spark.read.parquet(f"{tmp_path}/cluster_scatter").count() == len(members)

    cluster_ids = sorted(set(cluster_by_agency.values()))
    assert cluster_ids == ([1, 2, 3, 4, 5] if agencies else [])
    by_cluster = {
        n: [row for row in members if row["centroid_id"] == n] for n in cluster_ids
    }
    assert_same_rows(
        profiles_df, [build_cluster_profile(*cluster) for cluster in by_cluster.items()]
    )

    if agencies:
        points = standardize_features(agencies)
        assignments = np.array(
            [cluster_by_agency[row["inciso"]] - 1 for row in agencies]
        )
        centroids = np.array([points[assignments == j].mean(axis=0) for j in range(5)])
        assert (
            assign_nearest_centroids(points, centroids) == assignments
        ).mean() >= 0.95
        assert ((points - centroids[assignments]) ** 2).sum() <= (
            run_kmeans(points)[1] ** 2
        ).sum() + 1e-9


def test_empty_cluster_is_reinitialized_only_when_enabled(spark):
    df = create_local_df(
        spark, list(enumerate([0.0] * 8 + [5.0, 9.0])), "id int, x double"
    )

    def get_cluster_sizes(kmeans: KMeans) -> list[int]:
        model, _ = kmeans.fit(df, ["x"], ["id"])
        return sorted(
            row[1] for row in model.assign(df).groupBy("centroid_id").count().collect()
        )

    assert get_cluster_sizes(KMeans(k=3, refill_empty=False)) == [2, 8]
    assert get_cluster_sizes(KMeans(k=3)) == [1, 1, 8]
    assert get_cluster_sizes(KMeans(k=5)) == [1, 1, 8]


def test_saved_model_recovers_known_clusters_in_holdout_data(spark, tmp_path):
    group = F.floor(F.col("id") / 200)
    df = spark.range(1000).withColumns(
        {
            "group": group,
            "x": group * 10 + F.sin("id"),
            "y": group * 1e6,
            "flat": F.lit(0.1),
        }
    )
    train_df = df.filter("id % 2 = 0")
    holdout_df = df.filter("id % 2 = 1")
    for num_partitions in (1, 7):
        model, _ = KMeans().fit(
            train_df.repartition(num_partitions), ["x", "y", "flat"], ["x", "id"]
        )
        model.save(spark, str(tmp_path))
        assigned_df = ClusterModel.load(spark, str(tmp_path)).assign(holdout_df)
        assert assigned_df.filter("centroid_id = group + 1").count() == 500
