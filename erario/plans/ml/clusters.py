"""K-means clustering of agencies by budget size, execution and year-over-year change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.numbers import to_billions
from erario.functions.text import chart_label
from erario.operators.joins import join_lookup
from erario.operators.kmeans import ClusterModel, KMeans
from erario.operators.ranking import concat_top_k_labels

# Fact table columns required for clustering.
FACT_COLUMNS = (
    "fiscal_year",
    "inciso",
    "denominacion_inciso",
    "total_credito_vigente",
    "total_ejecucion",
    "avg_execution_rate_pct",
    "avg_credito_yoy_pct_change",
)

NUM_CLUSTERS = 5
MEASURES = ("avg_budget", "avg_execution", "avg_exec_rate", "avg_yoy_change")
CENTROID_INIT_ORDER = ("avg_budget", "inciso")
FIXED_ITERATIONS = 20

NUM_TOP_MEMBERS = 5
MEMBER_LABEL_WIDTH = 30


def compute_spending_features(facts: DataFrame) -> DataFrame:
    """Compute each agency's mean measures and active years from facts with a non-null credit."""
    return (
        facts.filter(F.col("total_credito_vigente").isNotNull())
        .groupBy("inciso")
        .agg(
            F.avg("total_credito_vigente").alias("avg_budget"),
            F.avg("total_ejecucion").alias("avg_execution"),
            F.avg(F.coalesce("avg_execution_rate_pct", F.lit(0.0))).alias(
                "avg_exec_rate"
            ),
            F.avg(F.coalesce("avg_credito_yoy_pct_change", F.lit(0.0))).alias(
                "avg_yoy_change"
            ),
            F.count_distinct("fiscal_year").alias("years_active"),
        )
    )


def _get_feature_columns(with_agency_code: bool) -> list[str]:
    return [*MEASURES, "years_active", *(["inciso"] if with_agency_code else [])]


def train(
    features: DataFrame, k: int = NUM_CLUSTERS, with_agency_code: bool = True
) -> ClusterModel:
    """Fit ``k`` non-empty clusters, iterating until convergence.

    The agency code is used as a feature unless ``with_agency_code`` is false. It separates central
    from local agencies, but carries no information about spending.
    """
    model, _ = KMeans(k).fit(
        features, _get_feature_columns(with_agency_code), CENTROID_INIT_ORDER
    )
    return model


def assign_deterministic_clusters(
    features: DataFrame, k: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each agency's cluster and centroid distance after fixed-iteration standard k-means."""
    kmeans = KMeans(
        k, max_iterations=FIXED_ITERATIONS, unsettled_share=0.0, refill_empty=False
    )
    model, cluster_means = kmeans.fit(
        features, _get_feature_columns(with_agency_code=True), CENTROID_INIT_ORDER
    )
    return model.assign(features, measure_to=cluster_means).select(
        "inciso", "centroid_id", "distance"
    )


def join_agency_names(assignments: DataFrame, facts: DataFrame) -> DataFrame:
    """Join cluster assignments and measures to the facts' agency names, one row per agency name."""
    agency_names = facts.select("inciso", "denominacion_inciso").distinct()
    return (
        join_lookup(agency_names, assignments, "inciso")
        .filter(F.col("centroid_id").isNotNull())
        .select("centroid_id", "inciso", "denominacion_inciso", *MEASURES)
    )


def build_scatter_data(assignments: DataFrame) -> DataFrame:
    """Build scatter plot data of budget size against execution rate, colored by cluster."""
    return assignments.select(
        "centroid_id",
        "inciso",
        "denominacion_inciso",
        to_billions("avg_budget").alias("avg_budget_billions"),
        "avg_exec_rate",
    )


def summarize_clusters(assignments: DataFrame) -> DataFrame:
    """Summarize :func:`join_agency_names` output by cluster: size, means and top-funded members."""
    cluster_stats = assignments.groupBy("centroid_id").agg(
        F.count("*").alias("member_count"),
        F.count_distinct("inciso").alias("agency_count"),
        F.avg("avg_budget").alias("mean_budget"),
        F.avg("avg_exec_rate").alias("mean_exec_rate"),
        F.avg("avg_yoy_change").alias("mean_yoy_change"),
    )
    top_members = concat_top_k_labels(
        assignments,
        "centroid_id",
        order=[F.desc("avg_budget"), "inciso", "denominacion_inciso"],
        k=NUM_TOP_MEMBERS,
        label=chart_label(
            "inciso", "denominacion_inciso", MEMBER_LABEL_WIDTH, separator="-"
        ),
        name="leading_members",
    )
    remaining_count = F.greatest(F.col("member_count") - NUM_TOP_MEMBERS, F.lit(0))
    return cluster_stats.join(top_members, "centroid_id").withColumn(
        "more_members", remaining_count
    )
