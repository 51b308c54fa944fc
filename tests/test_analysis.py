"""Test that the full analysis matches the individual jobs and overwrites previous outputs."""

import pytest

from erario.cli import discover_jobs as all_jobs
from erario.plans.ml import clusters, jobs
from erario.plans.ml.analysis import CONTROL_COLUMNS, REPORTS
from erario.plans.warehouse.jobs import fct_budget_execution
from tests.support.tables import (
    assert_same_rows,
    collect_rows,
    run_sql_spec,
    write_source_tables,
)


def test_analysis_writes_and_overwrites_outputs_with_control_totals(
    spark, tricky_dir, tmp_path
):
    totals_df = jobs.analyse_warehouse(spark, tricky_dir, model_dir=f"{tmp_path}/out")
    outputs = {
        name: spark.read.parquet(f"{tmp_path}/out/{name}") for name in CONTROL_COLUMNS
    }
    expected = []
    for name, column in CONTROL_COLUMNS.items():
        values = [row[column] for row in collect_rows(outputs[name])]
        total = float(sum(filter(None, values)))
        expected.append(
            {"output_name": name, "row_count": len(values), "control_total": total}
        )
    assert_same_rows(totals_df, expected)
    for name in REPORTS:
        assert_same_rows(outputs[name], run_sql_spec(tricky_dir, name))
    for name in ("forecast_model_metrics", "forecast_next_year"):
        assert_same_rows(
            outputs[name], all_jobs()[name](spark, tricky_dir), tolerance=1e-6
        )
    profiles_df = clusters.summarize_clusters(outputs["agency_clusters"])
    assert_same_rows(outputs["agency_cluster_profiles"], profiles_df)

    fct_budget_execution(
        spark, write_source_tables(tmp_path / "empty"), f"{tmp_path}/warehouse"
    )
    rerun_df = jobs.analyse_warehouse(
        spark, None, f"{tmp_path}/warehouse", f"{tmp_path}/out"
    )
    single_row_outputs = ("fact_summary", "forecast_model_metrics")
    assert set(rerun_df.collect()) == {
        (n, int(n in single_row_outputs), None) for n in CONTROL_COLUMNS
    }
    for chart in ("forecast_chart", "cluster_scatter"):
        assert spark.read.parquet(f"{tmp_path}/out/{chart}").isEmpty()


def test_analysis_requires_fact_table(spark, tmp_path):
    with pytest.raises(ValueError, match="needs a warehouse_dir"):
        jobs.analyse_warehouse(spark)
    with pytest.raises(RuntimeError, match="build it first"):
        jobs.analyse_warehouse(spark, warehouse_dir=str(tmp_path))
