"""Test that approximate aggregates meet their error bounds and do not depend on partitioning."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from erario.plans.audits import estimates, jobs
from tests.support.tables import assert_same_rows, run_sql_spec


def test_approx_quartiles_are_input_values_within_rank_error(spark, source_dir):
    amounts_by_org = {}
    for row in run_sql_spec(source_dir, "stg_budget_credits"):
        if row["monto_vigente"] is not None:
            amounts_by_org.setdefault(row["org_id"], []).append(row["monto_vigente"])

    actual = jobs.credit_quartiles_approx(spark, source_dir).collect()
    assert sorted(row["org_id"] for row in actual) == sorted(amounts_by_org)
    for row in actual:
        values = sorted(amounts_by_org[row["org_id"]])
        count = len(values)
        assert (row["value_count"], row["min_value"], row["max_value"]) == (
            count,
            values[0],
            values[-1],
        )
        for q in (25, 50, 75):
            ranks = range(
                bisect_left(values, row[f"p{q}"]), bisect_right(values, row[f"p{q}"])
            )
            assert any(
                abs(rank + 1 - q / 100 * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_approx_distinct_counts_are_within_tolerance(spark, source_dir):
    budget_lines = run_sql_spec(source_dir, "int_budget_unified")
    lines_by_period = {"all": budget_lines}
    for line in budget_lines:
        lines_by_period.setdefault(str(line["fiscal_year"]), []).append(line)

    actual = jobs.budget_distinct_counts_approx(spark, source_dir).collect()
    assert sorted(row["period"] for row in actual) == sorted(lines_by_period)
    for row in actual:
        assert row["row_count"] == len(lines_by_period[row["period"]])
        for column in ("inciso", "categoria", "budget_id"):
            exact_count = len(
                {line[column] for line in lines_by_period[row["period"]]} - {None}
            )
            assert abs(row[f"approx_{column}s"] - exact_count) <= 0.05 * exact_count


def test_duplicate_rows_do_not_change_high_cardinality_estimates(spark):
    id_str = F.col("id").cast("string")
    df = spark.range(0, 100_000, 1, numPartitions=1).withColumns(
        {
            "fiscal_year": F.lit(2011),
            "inciso": F.col("id"),
            "categoria": id_str,
            "data_source": id_str,
        }
    )
    baseline_df = estimates.estimate_distinct_counts(df).drop("row_count")
    duplicated_df = estimates.estimate_distinct_counts(
        df.union(df).repartition(7)
    ).drop("row_count")
    assert_same_rows(baseline_df, duplicated_df)
    assert all(
        abs(count - 100_000) < 5000
        for row in baseline_df.collect()
        for count in row[1:]
    )
