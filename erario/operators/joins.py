"""Skew-resistant joins that stay parallel when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.text import quoted
from erario.session import checkpoint_to_shared_dir, get_shuffle_partitions

MAX_BROADCAST_ROWS = 100_000
# A broadcast set of this many 64-bit ids takes about 100 MB.
MAX_BROADCAST_IDS = 2_000_000
# Smaller batches do not justify the task overhead, unless a core would otherwise be idle.
PAYLOADS_PER_TASK = 64
MAX_SALTED_KEYS = 10_000
# Salts are hash-partitioned, so several per task are needed to balance the load.
SALTS_PER_TASK = 8


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``rows`` using null-safe equality on the join keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle, which is not true of a lookup just grouped by the key. Null-safe
    equality forces a separate shuffle on each side, so Spark can split the skewed partition, or
    broadcast the lookup once its size is known.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    return rows.join(
        lookup_df.withColumnsRenamed(aliases), F.expr(condition), how
    ).drop(*aliases.values())


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it has at most ``max_rows``."""
    checkpointed_df = checkpoint_to_shared_dir(rows)
    return (
        F.broadcast(checkpointed_df)
        if checkpointed_df.count() <= max_rows
        else checkpointed_df
    )


def _prefilter_payloads(
    payloads_df: DataFrame, rows: DataFrame, key: str, row_count: int
) -> DataFrame:
    """Drop unmatched payloads before the shuffle, if the join keys are few enough to broadcast."""
    if row_count > MAX_BROADCAST_IDS:
        return payloads_df
    return payloads_df.join(F.broadcast(rows.select(key)), key, "left_semi")


def _task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks to use for processing ``row_count`` payloads."""
    target_tasks = max(
        spark.sparkContext.defaultParallelism, row_count // PAYLOADS_PER_TASK
    )
    return min(target_tasks, get_shuffle_partitions(spark), max(row_count, 1))


def _hash_join(
    narrow_df: DataFrame, payloads_df: DataFrame, keys: list[str], num_tasks: int
) -> DataFrame:
    """Shuffle hash join in a fixed number of tasks; sizing by bytes alone would give too few."""
    payloads_df = payloads_df.repartition(
        get_shuffle_partitions(payloads_df.sparkSession), *keys
    )
    return narrow_df.hint("shuffle_hash").join(payloads_df, keys).coalesce(num_tasks)


def join_payloads(payloads_df: DataFrame, narrow_df: DataFrame, key: str) -> DataFrame:
    """Inner-join large payload rows to narrow rows on an integer key that is unique on both sides.

    The narrow side is the build side of the hash join, so the payloads are neither sorted nor
    broadcast. ``narrow_df`` is read several times and should be checkpointed.
    """
    row_count = narrow_df.count()
    payloads_df = _prefilter_payloads(payloads_df, narrow_df, key, row_count)
    return _hash_join(
        narrow_df, payloads_df, [key], _task_count(narrow_df.sparkSession, row_count)
    )


def salted_join(
    rows: DataFrame, payloads_df: DataFrame, key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Inner-join narrow rows to one large payload per key, salting hot keys for costly row work.

    AQE measures skew in bytes, so it misses a million small rows that all reference the same file.
    The payloads of the hottest keys are therefore replicated across several tasks, and their rows
    are salted by a hash of ``salt_cols``. Payloads are shuffled once and are neither sorted nor
    broadcast. ``key`` is an integer; ``rows`` is read several times and should be checkpointed.
    """
    row_count = rows.count()
    num_tasks = _task_count(rows.sparkSession, row_count)
    payloads_df = _prefilter_payloads(payloads_df, rows, key, row_count)
    hot_keys_df = (
        rows.groupBy(key)
        .agg(F.ceil(F.count("*") / PAYLOADS_PER_TASK).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), key)
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = F.least(
        F.coalesce("_salts", F.lit(1)), F.lit(SALTS_PER_TASK * num_tasks)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts_df = df.join(F.broadcast(hot_keys_df), key, "left")
        return with_salt_counts_df.withColumn("_salt", salt).drop("_salts")

    salted_df = add_salt(rows, F.pmod(F.xxhash64(*salt_cols), num_salts))
    replicated_df = add_salt(
        payloads_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _hash_join(salted_df, replicated_df, [key, "_salt"], num_tasks).drop("_salt")


def repartition_if_underutilized(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by a unique key only if it would leave at least half the cores idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > num_cores
        else df.repartition(num_cores, key)
    )
