"""Test the forecast jobs against NumPy least squares on the fact rows from the SQL spec."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from erario.operators.regression import LinearModel
from erario.plans.ml import jobs
from tests.support.tables import assert_same_rows, run_sql_spec

LABEL_COLUMN = "total_credito_vigente"
MODEL_TERMS = ("intercept", "fiscal_year", "inciso", "yoy_change", "exec_rate")
TOLERANCE = 1e-7


@pytest.fixture(scope="module")
def facts(source_dir) -> list[dict]:
    return run_sql_spec(source_dir, "fct_budget_execution")


def build_design_matrix(rows: list[dict], years_ahead: int = 0) -> np.ndarray:
    rate_columns = ("avg_credito_yoy_pct_change", "avg_execution_rate_pct")
    values = [
        [
            1,
            row["fiscal_year"] + years_ahead,
            row["inciso"],
            *[row[col] or 0 for col in rate_columns],
        ]
        for row in rows
    ]
    return np.array(values, dtype=float).reshape(-1, len(MODEL_TERMS))


def get_labels(rows: list[dict]) -> np.ndarray:
    return np.array([row[LABEL_COLUMN] for row in rows])


def get_training_rows(facts: list[dict]) -> list[dict]:
    return [row for row in facts if (row[LABEL_COLUMN] or 0) > 0]


def fit(rows: list[dict]) -> np.ndarray:
    return np.linalg.lstsq(build_design_matrix(rows), get_labels(rows), rcond=None)[0]


def expected_predictions(
    facts: list[dict], base_year: int | None
) -> list[tuple[dict, float]]:
    base_rows = [
        row
        for row in facts
        if row["fiscal_year"] == base_year and row[LABEL_COLUMN] is not None
    ]
    weights = fit(get_training_rows(facts))
    return [
        (row, float(sum(build_design_matrix([row], years_ahead=1)[0] * weights)))
        for row in base_rows
    ]


def get_credit_years(source_dir: str) -> list[int]:
    return sorted(
        {row["fiscal_year"] for row in run_sql_spec(source_dir, "stg_budget_credits")}
    )


def test_model_coefficients_match_numpy(spark, source_dir, facts):
    rows = get_training_rows(facts)
    expected = [
        {"term": term, "coefficient": value, "training_rows": len(rows)}
        for term, value in zip(MODEL_TERMS, fit(rows).tolist())
        if rows
    ]
    assert_same_rows(jobs.forecast_model_fit(spark, source_dir), expected, TOLERANCE)


def test_model_metrics_match_numpy(spark, source_dir, facts):
    rows = get_training_rows(facts)
    (metrics,) = jobs.forecast_model_metrics(spark, source_dir).collect()
    if not rows:
        assert tuple(metrics) == (0, *[None] * 6)
        return
    actual = get_labels(rows)
    predicted = build_design_matrix(rows) @ fit(rows)
    errors = actual - predicted
    expected = {
        "evaluated_rows": len(rows),
        "mean_absolute_error": np.abs(errors).mean(),
        "mean_squared_error": (errors**2).mean(),
        "mean_squared_log_error": (
            (np.log1p(actual) - np.log1p(predicted.clip(0))) ** 2
        ).mean(),
        "median_absolute_error": np.median(np.abs(errors)),
        "r2_score": 1 - (errors**2).mean() / actual.var(),
        "explained_variance": 1 - errors.var() / actual.var(),
    }
    assert metrics.asDict() == pytest.approx(expected, rel=TOLERANCE)


def test_top_predictions_and_chart_data(spark, source_dir, facts, tmp_path):
    agency_names = {(row["inciso"], row["denominacion_inciso"]) for row in facts}
    latest_year = max((row["fiscal_year"] for row in facts), default=None)
    predictions = [
        (predicted, inciso, name, row[LABEL_COLUMN])
        for row, predicted in expected_predictions(facts, latest_year)
        for inciso, name in agency_names
        if inciso == row["inciso"]
    ]
    predictions.sort(key=lambda p: (-p[0], p[1], p[2] is not None, p[2] or "", -p[3]))
    columns = (f"predicted_{LABEL_COLUMN}", "inciso", "denominacion_inciso", "actual")
    expected = [
        dict(zip(columns, values), rank_no=n)
        for n, values in enumerate(predictions[:15], start=1)
    ]

    forecast_df = jobs.forecast_next_year(spark, source_dir, model_dir=str(tmp_path))
    assert_same_rows(forecast_df, expected, TOLERANCE)
    expected_chart = [
        {
            "rank_no": rank,
            "label": f"{inciso} - {(name or '')[:25]}",
            "actual_billions": actual / 1e9,
            "predicted_billions": predicted / 1e9,
        }
        for rank, (predicted, inciso, name, actual) in enumerate(
            predictions[:10], start=1
        )
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/forecast_chart"), expected_chart, TOLERANCE
    )


def test_agency_forecasts(spark, source_dir, facts):
    base_year = max(get_credit_years(source_dir), default=None)
    agency_names = dict(row.values() for row in run_sql_spec(source_dir, "dim_incisos"))
    by_agency = {}
    for row, predicted in expected_predictions(facts, base_year):
        by_agency.setdefault(row["inciso"], []).append((row[LABEL_COLUMN], predicted))
    expected = [
        {
            "inciso": inciso,
            "denominacion_inciso": agency_names.get(inciso),
            "forecast_year": base_year + 1,
            "fact_rows": len(pairs),
            "actual_credit": sum(actual for actual, _ in pairs),
            "predicted_credit": sum(predicted for _, predicted in pairs),
        }
        for inciso, pairs in by_agency.items()
    ]
    assert_same_rows(
        jobs.forecast_agency_budgets(spark, source_dir), expected, TOLERANCE
    )


def test_backtest(spark, source_dir, facts):
    results_by_year = {
        row["test_year"]: row
        for row in jobs.forecast_backtest(spark, source_dir).collect()
    }
    for year in get_credit_years(source_dir)[1:]:
        train_rows = [
            row for row in get_training_rows(facts) if row["fiscal_year"] < year
        ]
        test_rows = [
            row for row in get_training_rows(facts) if row["fiscal_year"] == year
        ]
        if not (train_rows and test_rows):
            continue
        row = results_by_year.pop(year)
        assert (row["training_rows"], row["test_rows"]) == (
            len(train_rows),
            len(test_rows),
        )
        baseline_mae = np.abs(
            get_labels(test_rows) - get_labels(train_rows).mean()
        ).mean()
        assert row["baseline_absolute_error"] == pytest.approx(baseline_mae)
        # With collinear features the least-squares solution is not unique, so test errors can differ.
        if np.linalg.matrix_rank(build_design_matrix(train_rows)) == len(MODEL_TERMS):
            errors = get_labels(test_rows) - build_design_matrix(test_rows) @ fit(
                train_rows
            )
            assert row["mean_absolute_error"] == pytest.approx(np.abs(errors).mean())
            assert row["root_mean_squared_error"] == pytest.approx(
                np.sqrt((errors**2).mean())
            )
    assert not results_by_year


def test_constant_and_collinear_features_still_fit_exactly(spark):
    x = F.col("id")
    df = spark.range(1000).withColumns(
        {"copy": x * 3, "constant": F.lit(0.1), "y": 5 + x * 2}
    )
    model = LinearModel.fit(df, ["id", "copy", "constant"], "y")
    assert model.coefficients["constant"] == 0
    assert df.agg(F.max(F.abs(F.col("y") - model.prediction()))).first()[0] < 1e-8


def test_jobs_use_saved_model_until_retrained(spark, tricky_dir, tmp_path):
    model_path = f"{tmp_path}/{jobs.FORECAST_MODEL}"
    LinearModel({"intercept": 42.0}, 1).save(spark, model_path)
    forecast_df = jobs.forecast_next_year(spark, tricky_dir, model_dir=str(tmp_path))
    assert {row[f"predicted_{LABEL_COLUMN}"] for row in forecast_df.collect()} == {42.0}

    jobs.forecast_model_fit(spark, tricky_dir, model_dir=str(tmp_path))
    assert set(LinearModel.load(spark, model_path).coefficients) == set(MODEL_TERMS)
