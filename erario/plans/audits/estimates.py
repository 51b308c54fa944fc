"""Single-pass approximate statistics for very large tables, using fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.text import concat_key_columns
from erario.plans.warehouse.unified import BUDGET_KEY
from erario.session import checkpoint_to_shared_dir

# Limits the rank error of the approximate quartiles to 0.1%.
QUANTILE_ACCURACY = 1000
# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_credit_quartiles(credits: DataFrame) -> DataFrame:
    """Return approximate quartiles and exact count, min and max of current credit per agency."""
    amount = F.col("monto_vigente")
    quartiles = F.percentile_approx(amount, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        credits.groupBy("org_id")
        .agg(
            F.count(amount).alias("value_count"),
            F.min(amount).alias("min_value"),
            *[quartiles[i].alias(name) for i, name in enumerate(("p25", "p50", "p75"))],
            F.max(amount).alias("max_value"),
        )
        .filter(F.col("value_count") > 0)
    )


def _hash_non_null(column: str) -> Column:
    # Hash the values first because HLL sketches ignore empty strings.
    return F.when(F.col(column).isNotNull(), F.xxhash64(column))


def _estimate_cardinality(sketch_column: str) -> Column:
    # The estimate of an unmerged sketch depends on insertion order. Merging the sketch with
    # itself makes the estimate depend only on the set of values.
    return F.hll_sketch_estimate(F.hll_union(sketch_column, sketch_column))


def estimate_distinct_counts(unified: DataFrame) -> DataFrame:
    """Estimate distinct agencies, categories and keys per year and overall (period ``all``)."""
    hashes = {
        "approx_incisos": _hash_non_null("inciso"),
        "approx_categorias": _hash_non_null("categoria"),
        # The concatenated key has the same cardinality as the budget ID, so skip the slow MD5.
        "approx_budget_ids": F.xxhash64(concat_key_columns(*BUDGET_KEY)),
    }
    sketches = [
        F.hll_sketch_agg(value, SKETCH_BITS).alias(name)
        for name, value in hashes.items()
    ]
    yearly = unified.groupBy("fiscal_year").agg(
        F.count("*").alias("row_count"), *sketches
    )
    yearly = checkpoint_to_shared_dir(
        yearly.selectExpr("string(fiscal_year) AS period", "row_count", *hashes)
    )
    overall = yearly.agg(
        F.lit("all").alias("period"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *[F.hll_union_agg(name).alias(name) for name in hashes],
    )
    return yearly.unionByName(overall).withColumns(
        {name: _estimate_cardinality(name) for name in hashes}
    )
