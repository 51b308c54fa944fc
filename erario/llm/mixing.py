"""Resample sources to target weights using entropy balancing.

The mix uses the per-document sampling rates that meet each source's target word count while
minimising the relative entropy (KL divergence) from sampling every document once. The dual problem
is convex and has one Lagrange multiplier per source, the exponential tilt. At the optimum, a
document's rate is ``min(max_repeats, exp(tilt * size))``. Long documents therefore deviate most
from rate 1, which meets the targets while repeating or dropping few documents.

A plan has one row per source, and that row is enough to compute each document's copy count, so
applying a plan does not shuffle any text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.text import quoted
from erario.operators.joins import MAX_BROADCAST_ROWS, join_lookup, broadcast_if_small
from erario.operators.ranking import with_row_number
from erario.session import checkpoint_to_shared_dir

WORD = r"[^\x20\x09-\x0D]+"
TOLERANCE = 1e-6
MAX_ITERATIONS = 100


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``size`` in words, checkpointed for reuse."""
    return checkpoint_to_shared_dir(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select("source", F.isnull("source").alias("unnamed")).distinct()
    numbered = with_row_number(sources, ["unnamed", "source"], "place", start=0)
    weight = F.array(*map(F.lit, cycle))[F.col("place") % len(cycle)]
    return numbered.select("source", weight.alias("weight"))


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so the result is independent of row order and reproducible across runs."""
    return F.coalesce(F.sum(value.cast("decimal(38,12)")).cast("double"), F.lit(0.0))


def _allocate_budget(sources: DataFrame, budget_share: float) -> DataFrame:
    """Allocate the word budget by weight, redistributing whatever exceeds a source's capacity."""
    capacity = F.col("max_repeats") * F.col("source_size")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= capacity
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * budget_share
            - _deterministic_sum(F.when(is_capped, capacity)),
            _deterministic_sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, capacity)
            )
        words_per_weight = remaining_budget / uncapped_weight


def _sampling_rate(source_plan: Column, size: Column) -> Column:
    rate = F.least(F.exp(source_plan["tilt"] * size), source_plan["max_repeats"])
    return F.when((size > 0) & (source_plan["target"] > 0), rate).otherwise(0.0)


def _newton_step(histogram: DataFrame, sources: DataFrame) -> DataFrame:
    """Update the tilt of every source with one safeguarded Newton step.

    A single aggregation computes the dual's gradient and diagonal Hessian for all sources. The
    step is taken on the log of the word count, which is much closer to linear in the tilt. A step
    that leaves the bracketing interval falls back to bisection.
    """
    size, tilt, target, sampled_words = map(F.col, ("size", "tilt", "target", "taken"))
    rate = _sampling_rate(F.struct("tilt", "target", "max_repeats"), size)
    bin_words = rate * size * F.col("count")
    moments = (
        join_lookup(histogram, sources, "source", how="inner")
        .groupBy(sources.columns)
        .agg(
            _deterministic_sum(bin_words).alias("taken"),
            _deterministic_sum(
                F.when(rate < F.col("max_repeats"), bin_words * size)
            ).alias("curvature"),
        )
    )
    bracketed = moments.withColumns(
        {
            "solved": F.abs(sampled_words - target)
            <= TOLERANCE * F.greatest(target, F.lit(1.0)),
            "low": F.when(sampled_words < target, tilt).otherwise(F.col("low")),
            "high": F.when(sampled_words > target, tilt).otherwise(F.col("high")),
        }
    )
    low, high = F.col("low"), F.col("high")
    newton_tilt = tilt + F.log(F.try_divide(target, sampled_words)) * F.try_divide(
        sampled_words, F.col("curvature")
    )
    next_tilt = F.when(F.col("solved"), tilt).when(
        (newton_tilt > low) & (newton_tilt < high), newton_tilt
    )
    return bracketed.withColumn("tilt", next_tilt.otherwise((low + high) / 2)).select(
        sources.columns
    )


def _solve_tilts(histogram: DataFrame, targets: DataFrame) -> DataFrame:
    """Solve the dual problem for each source's tilt.

    Sizes are at least 1, so the tilt lies between 0 and ``log(target / source_size)``.
    """
    log_ratio = F.log(F.try_divide(F.col("target"), F.col("source_size")))
    tilt_bound = 2 * F.coalesce(log_ratio, F.lit(0.0))
    is_capped = F.col("target") >= F.col("max_repeats") * F.col("source_size")
    sources = targets.withColumns(
        {
            "tilt": F.when(is_capped, tilt_bound).otherwise(0.0),
            "low": F.least(tilt_bound, F.lit(0.0)),
            "high": F.greatest(tilt_bound, F.lit(0.0)),
            "solved": F.lit(False),
        }
    )
    can_broadcast = sources.count() <= MAX_BROADCAST_ROWS
    for _ in range(MAX_ITERATIONS):
        updated = _newton_step(
            histogram, F.broadcast(sources) if can_broadcast else sources
        )
        sources = checkpoint_to_shared_dir(
            updated.coalesce(1) if can_broadcast else updated
        )
        if sources.filter(~F.col("solved")).isEmpty():
            return sources.drop("low", "high", "solved")
    raise ArithmeticError(f"The tilts did not converge in {MAX_ITERATIONS} iterations.")


def _sampling_priority(source_plan: Column, doc_id: Column, size: Column) -> Column:
    """Return a document's priority for an extra copy (lowest first), or null for an integer rate.

    Uses Pareto sampling: the priority is the log odds ratio of a seeded uniform value to the
    rate's fractional part, so the selection probability is approximately that fractional part.
    """
    fraction = _sampling_rate(source_plan, size) % 1
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(source_plan["seed"], doc_id, size), 12) + 0.5
    ) / 2.0**52
    return F.log(uniform_hash / (1 - uniform_hash)) - F.log(fraction / (1 - fraction))


def _compute_priority_cutoffs(
    sizes: DataFrame, histogram: DataFrame, sources: DataFrame
) -> DataFrame:
    """Find each source's largest priority value that still moves its word count closer to target.

    Rows with equal priority are selected together. Priorities are range-partitioned and running
    totals are computed within each range, so no single task has to process an entire source.
    """
    source_plan = F.struct(*sources.columns)
    size = F.col("size")
    base_words = F.sum(
        F.floor(_sampling_rate(source_plan, size)) * size * F.col("count")
    )
    shortfalls = (
        join_lookup(histogram, sources, "source")
        .groupBy("source")
        .agg((F.first("target") - base_words).alias("shortfall"))
    )
    priorities = checkpoint_to_shared_dir(
        join_lookup(sizes, sources, "source")
        .select(
            "source",
            "size",
            _sampling_priority(source_plan, F.col("doc_id"), size).alias("priority"),
        )
        .filter(F.isnotnull("priority"))
        .groupBy("source", "priority")
        .agg(F.sum("size").alias("size"))
        .repartitionByRange("source", "priority")
        .withColumn("range", F.spark_partition_id())
    )
    range_sizes = priorities.groupBy("source", "range").agg(F.sum("size").alias("size"))
    range_offset = (
        F.sum(size).over(Window.partitionBy("source").orderBy("range")) - size
    )
    range_budgets = join_lookup(range_sizes, shortfalls, "source").select(
        "source", "range", (F.col("shortfall") - range_offset).alias("room")
    )
    range_window = Window.partitionBy("source", "range").orderBy("priority")
    midpoint = F.sum(size).over(range_window) - size / 2
    return (
        join_lookup(
            priorities,
            broadcast_if_small(range_budgets.filter("room > 0")),
            "source",
            "range",
            how="inner",
        )
        .withColumn("fits", midpoint <= F.col("room"))
        .groupBy("source")
        .agg(F.max(F.when(F.col("fits"), F.col("priority"))).alias("cutoff"))
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan with one row per source: its ``source_size``, ``target`` and ``tilt``.

    ``sizes`` is the output of :func:`compute_document_sizes`. The budget is ``budget_share`` of the
    total word count, allocated in proportion to each ``source``'s ``weight`` in ``weights``. A
    target is capped at ``max_repeats`` times the source's size, and the excess is redistributed.
    Null is treated as a regular source. Sources with a missing or non-positive weight get target
    0, and multiple weights for the same source are summed. Empty input produces an empty plan.
    """
    if max_repeats < 1 or not 0 <= budget_share < math.inf:
        raise ValueError("A mix needs max_repeats >= 1 and a finite budget_share >= 0.")
    sizes = sizes.select("doc_id", "source", "size")
    parallelism = sizes.sparkSession.sparkContext.defaultParallelism
    histogram = checkpoint_to_shared_dir(
        sizes.groupBy("source", "size").count().coalesce(parallelism)
    )
    totals = histogram.groupBy("source").agg(F.expr("sum(size * count) AS source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = join_lookup(totals, weights, "source").withColumns(
        {
            "weight": F.greatest("weight", F.lit(0.0)),
            "max_repeats": F.lit(max_repeats),
            "seed": F.lit(seed),
        }
    )
    source_tilts = _solve_tilts(
        histogram, _allocate_budget(checkpoint_to_shared_dir(sources), budget_share)
    )
    cutoffs = _compute_priority_cutoffs(
        sizes, histogram, broadcast_if_small(source_tilts)
    )
    return broadcast_if_small(join_lookup(source_tilts, cutoffs, "source"))


def _with_source_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
    return join_lookup(
        df, plan.select("source", F.struct(*plan.columns).alias("plan")), "source"
    )


def _copy_count() -> Column:
    plan, size = F.col("plan"), F.col("size")
    has_extra_copy = _sampling_priority(plan, F.col("doc_id"), size) <= plan["cutoff"]
    return F.floor(_sampling_rate(plan, size)) + F.when(has_extra_copy, 1).otherwise(0)


def compute_copy_counts(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target``, ``rate`` and integer ``copies`` to each row of ``sizes``.

    ``copies`` is the rate rounded up or down so that each source's word count is within half a
    document of its target. Documents with no words get zero copies. Rows with the same id
    (including null) and size are rounded identically, so they count as one document in that bound.
    """
    return _with_source_plan(sizes.select("doc_id", "source", "size"), plan).select(
        "doc_id",
        "source",
        "size",
        "plan.source_size",
        "plan.target",
        _sampling_rate(F.col("plan"), F.col("size")).alias("rate"),
        _copy_count().alias("copies"),
    )


def resample_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row of ``docs`` once per planned copy, with all columns unchanged."""
    row_struct = F.struct(*map(quoted, docs.columns)).alias("row")
    docs_with_size = docs.select(
        row_struct, "doc_id", "source", word_count("text").alias("size")
    )
    repeated_rows = F.inline(F.array_repeat("row", _copy_count().cast("int")))
    return _with_source_plan(docs_with_size, plan).select(repeated_rows)
