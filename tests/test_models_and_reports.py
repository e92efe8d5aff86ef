"""Models against closed-form solutions, and report edge cases on small made-up panels."""

from __future__ import annotations

import os

import numpy as np
import pytest

from censuskit.plans import models, reports
from censuskit.sources.tables import read_panel
from tests.conftest import data_root
from tests.panels import panel, unit


def test_region_ridge_matches_closed_form(spark):
    p = read_panel(spark, os.path.join(data_root(), "sf0.01"))
    training = models.region_training_rows(p).toPandas()
    counts = training.groupby("region").size()
    order = sorted(counts.index, key=lambda r: (-counts[r], r))
    ix = {r: i for i, r in enumerate(order)}
    x = np.column_stack([training["year"].astype(float), training["region"].map(ix).astype(float)])
    y = training["y"].to_numpy()
    c = np.cov(x.T, bias=True)
    cy = np.array([np.mean((x[:, j] - x[:, j].mean()) * (y - y.mean())) for j in range(2)])
    b = np.linalg.solve(c + (0.1 / y.std()) * np.diag(np.diag(c)), cy)
    a = y.mean() - b @ x.mean(axis=0)
    got = {r.region: r.prediction_2030 for r in models.region_ridge_forecast(p).collect()}
    for region, i in ix.items():
        assert got[region] == pytest.approx(a + b @ np.array([2030.0, i]), rel=1e-9)


def test_district_model_fits_identifiable_predictions(spark):
    p = read_panel(spark, os.path.join(data_root(), "sf0.01"))
    rows = models.district_rows(p)
    model = models.fit_district_model(rows)
    train = model.transform(rows.where("train")).select("features", "label", "prediction").toPandas()
    x = np.vstack([v.toArray() for v in train["features"]])
    x = np.column_stack([x, np.ones(len(x))])
    coef, *_ = np.linalg.lstsq(x, train["label"].to_numpy(), rcond=None)
    fitted = x @ coef
    assert np.allclose(train["prediction"].to_numpy(), fitted, rtol=1e-4, atol=1.0)
    evaluation = models.district_model_evaluation(p).collect()[0]
    assert evaluation.train_rows + evaluation.test_rows == rows.count()
    assert evaluation.rmse > 0


def test_state_growth_skips_repeated_years_and_zero(spark):
    df = panel(spark, [
        unit("2000-AL-1", 2000, "AL", 40, "Alabama", 4447100),
        unit("2010-AL-1", 2010, "AL", 40, "Alabama", 4779736),
        unit("2020-AL-1", 2020, "AL", 40, "Alabama", 5024279),
        unit("2000-NV-1", 2000, "NV", 40, "Nevada", 0),
        unit("2010-NV-1", 2010, "NV", 40, "Nevada", 10),
        unit("2020-NV-1", 2020, "NV", 40, "Nevada", 11),
        unit("2020-NV-2", 2020, "NV", 40, "Nevada", 12),
        unit("2010-PR-1", 2010, "PR", 40, "Puerto Rico", 5),
        unit("2020-PR-1", 2020, "PR", 40, "Puerto Rico", 6),
    ])
    got = sorted(tuple(r) for r in reports.state_growth(df).collect())
    assert got == [("Alabama", 2000, 2010, 7.48), ("Alabama", 2000, 2020, 12.98), ("Alabama", 2010, 2020, 5.12)]


def test_youth_change_skips_missing_year(spark):
    df = panel(spark, [
        unit("2000-AL-5", 2000, "AL", 50, "Autauga", 100, total_adult_pop=75),
        unit("2020-AL-5", 2020, "AL", 50, "Autauga", 100, total_adult_pop=80),
    ])
    rows = sorted(reports.county_youth_share(df).collect(), key=lambda r: r.year)
    assert rows[0].change_in_percentage is None
    assert rows[1].change_in_percentage == pytest.approx(-5.0)


def test_top_districts_by_year_tie_break(spark):
    df = panel(spark, [
        unit("2020-TX-1", 2020, "TX", 500, "District 1", 700, district=1),
        unit("2020-AL-1", 2020, "AL", 500, "District 9", 700, district=9),
        unit("2020-AL-2", 2020, "AL", 500, "District 2", 700, district=2),
        unit("2020-AK-1", 2020, "AK", 500, "District 1", None, district=1),
    ])
    got = [(r.state_abbr, r.district) for r in reports.top_districts_by_year(df, k=2).collect()]
    assert got == [("AL", 2), ("AL", 9)]


def test_complete_units_need_one_row_each_year(spark):
    df = panel(spark, [
        unit("2000-AL-1", 2000, "AL", 500, "District 1", 10, district=1, total_adult_pop=7),
        unit("2000-AL-2", 2000, "AL", 500, "District 1", 10, district=1, total_adult_pop=7),
        unit("2020-AL-1", 2020, "AL", 500, "District 1", 10, district=1, total_adult_pop=7),
        unit("2000-AK-1", 2000, "AK", 500, "District 1", 10, district=0, total_adult_pop=7),
        unit("2010-AK-1", 2010, "AK", 500, "District 1", 12, district=0, total_adult_pop=8),
        unit("2020-AK-1", 2020, "AK", 500, "District 1", 11, district=0, total_adult_pop=9),
    ])
    got = reports.district_age_panel(df).collect()
    assert sorted((r.state_abbr, r.year, r.total_youth_population) for r in got) == [
        ("AK", 2000, 3), ("AK", 2010, 4), ("AK", 2020, 2)]


def test_histogram_edges(spark):
    df = panel(spark, [unit(f"2000-AL-{i}", 2000, "AL", 50, f"C{i}", v) for i, v in enumerate([0, 5, 10, 10])]
               + [unit("2010-AL-9", 2010, "AL", 50, "C9", 7)])
    rows = {(r.year, r.bin): r for r in reports.county_population_histogram(df, bins=2).collect()}
    assert (rows[(2000, 1)].n, rows[(2000, 2)].n) == (1, 3)
    assert (rows[(2010, 1)].lower, rows[(2010, 2)].upper, rows[(2010, 1)].n, rows[(2010, 2)].n) == (6.5, 7.5, 0, 1)


def test_single_year_forecast_is_null(spark):
    df = panel(spark, [unit("2000-AL-1", 2000, "AL", 40, "Alabama", 10), unit("2000-AL-2", 2000, "AL", 40, "Alabama", 12)])
    row = reports.unit_linear_forecast(df).collect()[0]
    assert (row.points, row.forecast) == (2, None)


def test_region_model_summary_table(spark):
    p = read_panel(spark, os.path.join(data_root(), "sf0.01"))
    rows = models.region_model_summary(p).collect()
    assert [r.term for r in rows] == ["year", "region_index", "intercept"]
    assert all(r.std_error is not None and r.std_error > 0 for r in rows)
    assert all(r.t_value == pytest.approx(r.estimate / r.std_error, rel=1e-6) for r in rows)
    assert all(0.0 <= r.p_value <= 1.0 for r in rows)
    assert rows[0].rmse == pytest.approx(rows[0].mse ** 0.5)


def test_district_forecast_reports_complete_units(spark):
    p = read_panel(spark, os.path.join(data_root(), "sf0.01"))
    got = models.district_forecast(p)
    assert got.columns == ["year", "distinct_id", "state_abbr", "name", "region", "predicted_population_2030",
                           "population_2000", "population_2010", "population_2020"]
    rows = got.collect()
    assert len(rows) == reports.district_stagnation(p).count()
    assert all(r.year == 2030 and r.distinct_id == f"{r.state_abbr}-{r.name}" for r in rows)
