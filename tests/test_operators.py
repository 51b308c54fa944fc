"""Test that the skew-resistant operators exactly match their naive, single-task equivalents."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from erario.frames import create_local_df
from erario.operators import joins, profiles, ranking
from erario.operators.checks import NotNull, Relationship, Unique, run_checks
from erario.operators.joins import join_lookup, broadcast_if_small, salted_join
from erario.operators.lag import with_lag_columns
from erario.operators.quantiles import MEDIAN_RANKS, QUARTILES, Distribution
from tests.support.tables import assert_same_rows, get_final_plan, collect_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_task_share(df) -> float:
    partition_ids = [
        row["task"] for row in df.withColumn("task", F.spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def generate_series_rows(shape: str) -> list[tuple]:
    rng = random.Random(shape)

    def make_row(key, label=None):
        amount = rng.choice([None, 0.0, -1.5, rng.random(), rng.random()])
        return (key, label, rng.randint(1, 3), amount, rng.choice([None, "", "a", "ñ"]))

    skewed_rows = {
        "even": [],
        "hot group": [make_row(0) for _ in range(6000)],
        "hot copies": [(0, "x", 2, 0.5, None)] * 45_000
        + [make_row(0, "x") for _ in range(100)],
    }
    return skewed_rows[shape] + [
        make_row(rng.randint(0, 300), rng.choice("xy")) for _ in range(6000)
    ]


@pytest.mark.parametrize("shape", ["even", "hot group", "hot copies"])
def test_lag_matches_window_lag_and_splits_skewed_groups(spark, configure, shape):
    configure(NO_COALESCING)
    schema = "key int, label string, year int, amount double, name string"
    df = create_local_df(spark, generate_series_rows(shape), schema)
    keys = ["key", "label"]
    order_by = ["year", "amount", "name"]
    lag_columns = {"last_amount": "amount", "last_name": "name"}

    lagged_df = with_lag_columns(df, keys, order_by, lag_columns, small_group_rows=10)

    window = Window.partitionBy(*keys).orderBy(*order_by)
    expected_df = df.withColumns(
        {alias: F.lag(col).over(window) for alias, col in lag_columns.items()}
    )
    assert_same_rows(lagged_df, expected_df, tolerance=0)
    assert largest_task_share(lagged_df) < (0.45 if shape == "hot copies" else 0.25)


@pytest.mark.parametrize("count", [0, 1, 2, 5])
def test_lag_when_every_row_is_a_slice_boundary(spark, count):
    df = spark.range(count).withColumn("key", F.lit(None).cast("int"))
    lagged_df = with_lag_columns(
        df, ["key"], ["id"], {"last": "id"}, small_group_rows=0
    )
    assert [row["last"] for row in lagged_df.orderBy("id").collect()] == [
        None,
        *range(count),
    ][:count]


def test_row_number_avoids_single_partition(spark, configure):
    configure(NO_COALESCING)
    words_df = spark.range(5000).select(F.md5(F.col("id").cast("string")).alias("word"))
    numbered_df = ranking.with_row_number(words_df, ["word"], "number")
    assert [row["number"] for row in sorted(numbered_df.collect())] == list(
        range(1, 5001)
    )
    assert "SinglePartition" not in get_final_plan(numbered_df)


def test_top_k_per_group_is_limited_before_the_shuffle(spark):
    df = spark.range(1000).withColumn("key", F.col("id") % 2)
    top_df = ranking.top_k_per_group(df, ["key"], [F.desc("id")], 2)
    assert sorted(map(tuple, top_df.collect())) == [
        (996, 0, 2),
        (997, 1, 2),
        (998, 0, 1),
        (999, 1, 1),
    ]
    assert "row_number(), 2, Partial" in get_final_plan(top_df)


@pytest.mark.parametrize("max_ranked", [200_000, 2], ids=["roomy bins", "crowded bins"])
def test_order_statistics_are_exact_for_any_distribution(spark, configure, max_ranked):
    configure(NO_COALESCING)
    rng = random.Random(5)
    groups = {
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(3001)
        ],
        "one bin": [1e6 + rng.random() for _ in range(3000)],
        "copies": [0.0] * 1500 + [rng.gauss(0, 1) for _ in range(1000)],
        "single": [-7.0],
        None: [1.0, 2.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_local_df(
        spark, [*rows, ("only null", None)], "key string, value double"
    )

    expected = []
    for key, values in groups.items():
        sorted_values, last_index = sorted(values), len(values) - 1
        indices = {
            f"p{q}": math.floor(q / 100 * last_index + 0.5) for q in (25, 50, 75)
        }
        indices |= {
            "lower_middle": last_index // 2,
            "upper_middle": (last_index + 1) // 2,
        }
        expected.append(
            {
                "key": key,
                **{name: sorted_values[index] for name, index in indices.items()},
            }
        )
    actual_df = Distribution(df, ["key"], "value").values_at(
        QUARTILES | MEDIAN_RANKS, max_ranked
    )
    assert sorted(collect_rows(actual_df), key=str) == sorted(expected, key=str)


def test_join_lookup_allows_aqe_skew_join_with_aggregated_lookup(
    spark, split_small_skew
):
    key = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 100).alias("key")
    df = spark.range(60_000).select("id", key)
    joined_df = join_lookup(df, df.groupBy("key").count(), "key")
    assert "skew=true" in get_final_plan(joined_df)
    assert joined_df.filter("count IS NOT NULL").count() == 60_000


def test_salted_join_spreads_hot_key_across_partitions(spark):
    key = F.when(F.col("id") < 6000, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(8000).select("id", key)
    payloads_df = spark.range(7000).selectExpr("id AS key", "id * 2 AS payload")
    joined_df = salted_join(df, payloads_df, "key", ["id"])
    assert_same_rows(joined_df, df.join(payloads_df, "key"))
    assert largest_task_share(joined_df) < 0.3


@pytest.mark.parametrize("bound", [100, 99], ids=["few wanted", "many wanted"])
def test_join_payloads_returns_same_rows_with_and_without_broadcast(
    spark, configure, monkeypatch, bound
):
    configure({"spark.sql.shuffle.partitions": "5000"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", bound)
    payloads_df = spark.range(1000).selectExpr("id", "repeat('x', id) AS payload")
    joined_df = joins.join_payloads(payloads_df, spark.range(950, 1050), "id")
    assert ("Broadcast" in get_final_plan(joined_df)) == (bound == 100)
    assert_same_rows(joined_df, payloads_df.filter("id >= 950"))
    assert joined_df.rdd.getNumPartitions() <= 100


def test_broadcast_if_small_respects_max_rows(spark, configure):
    configure(NO_BROADCAST)
    for row_count, is_broadcast in [(10, True), (11, False)]:
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(row_count), max_rows=10), "id"
        )
        assert ("Broadcast" in get_final_plan(joined_df)) == is_broadcast


def test_checks_report_failure_counts(spark):
    child_df = create_local_df(
        spark, [(n,) for n in (1, 1, 1, 2, 2, 3, None, None)], "id int"
    )
    models = {
        "child": child_df,
        "parent": child_df.filter("id = 2 OR id IS NULL"),
        "none": child_df.limit(0),
    }
    checks = [
        check
        for model in ("child", "none")
        for check in (
            NotNull(model, "id"),
            Unique(model, "id"),
            Relationship(model, "id", "parent", "id"),
        )
    ]
    assert sorted(map(tuple, run_checks(models, checks).collect())) == [
        ("child", "id", "not_null", 2, "FAIL", 8),
        ("child", "id", "relationships", 4, "FAIL", 8),
        ("child", "id", "unique", 2, "FAIL", 8),
        ("none", "id", "not_null", 0, "PASS", 0),
        ("none", "id", "relationships", 0, "PASS", 0),
        ("none", "id", "unique", 0, "PASS", 0),
    ]


@pytest.mark.parametrize("times", [0, 2])
@pytest.mark.parametrize(
    "other", [Unique("t", "id"), Relationship("t", "id", "t", "id")]
)
def test_not_null_check_counts_nulls_alongside_key_check_on_other_column(
    spark, other, times
):
    df = create_local_df(
        spark, [(1, None), (None, None), (1, 7)] * times, "id int, value int"
    )
    results_df = run_checks({"t": df}, [NotNull("t", "value"), other])
    (null_check,) = results_df.filter("column_name = 'value'").collect()
    assert (null_check["failures"], null_check["rows_checked"], results_df.count()) == (
        2 * times,
        3 * times,
        2,
    )


def test_check_on_unknown_model_raises(spark):
    with pytest.raises(KeyError, match="misspelt"):
        run_checks({"model": spark.range(1)}, [NotNull("misspelt", "id")])


def test_profiles_handle_special_column_names_and_skip_stats_for_strings(spark):
    schema = "`Gasto.total` int, `a``b` string"
    df = create_local_df(spark, [(1, " "), (None, "x"), (3, None)], schema)
    assert sorted(map(tuple, profiles.null_profile({"t": df}).collect())) == [
        ("t", "Gasto.total", 3, 1, 0),
        ("t", "a`b", 3, 1, 1),
    ]
    (stats,) = profiles.numeric_profile(df).collect()
    assert tuple(stats) == (
        "Gasto.total",
        2,
        1,
        2.0,
        math.sqrt(2),
        1.0,
        1.0,
        3.0,
        3.0,
        3.0,
    )


@pytest.mark.parametrize(
    "copies", [2, 700], ids=["within the first rows", "over several files"]
)
def test_sample_rows_returns_first_distinct_rows(spark, tmp_path, copies):
    df = spark.range(3000, numPartitions=3).selectExpr(
        f"id DIV {copies} AS n", "-n AS `a.b`"
    )
    df.write.parquet(f"{tmp_path}/t")
    sample_df = profiles.sample_rows({"t": spark.read.parquet(f"{tmp_path}/t")}, 3)
    assert list(map(tuple, sample_df.collect())) == [
        ("t", n + 1, *cell)
        for n in range(3)
        for cell in [("n", str(n)), ("a.b", str(-n))]
    ]


def test_sample_rows_does_not_read_later_files(spark, tmp_path):
    spark.range(9, numPartitions=1).write.parquet(f"{tmp_path}/t")
    (tmp_path / "t/z.parquet").write_bytes(b"made up, and no Parquet file")
    df = spark.read.schema("id bigint").parquet(f"{tmp_path}/t")
    assert profiles.sample_rows({"t": df}, 3).count() == 3


def test_shared_scan_preserves_per_model_counts(spark):
    rows = [((1,), (None,)), ((None,), (None,)), (None, (2,))]
    shared_df = create_local_df(spark, rows, "a struct<x: int>, b struct<x: int>")
    models = {
        name: shared_df.filter(F.isnotnull(name)).select(f"{name}.*") for name in "ab"
    }
    checks = [NotNull("a", "x"), NotNull("b", "x"), Unique("b", "x")]
    assert_same_rows(run_checks(models, checks, shared_df), run_checks(models, checks))
