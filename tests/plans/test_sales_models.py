"""Test the deep tree and seasonal ARIMA models by recomputing daily forecasts from their output rows."""

from datetime import date
from itertools import product

import numpy as np
import pytest

from gleanery.operators.arima import COEFFICIENT_BOUND, COEFFICIENTS, fit_arima
from gleanery.plans.sales import jobs, sql
from tests.plans.test_sales import load_daily_sales, sales
from tests.support import frame, index_by_key, records, run_sql, write_table

REQUIRED_DAYS = {date(2022, 1, 1), date(2023, 12, 31)}


def build_named_features(folder, department, spec, tmp_dir):
    """Return a department's dates through 2024, features by name, and targets. Missing values are NaN."""
    series = run_sql(
        folder,
        f"FROM ({sql.PREPARED_SERIES}) WHERE department_id = {department} ORDER BY day",
    )
    days = series["day"].to_pylist()
    cleaned = np.where(series["is_future"], np.nan, series["cleaned"])
    date_spine_dir = write_table(
        tmp_dir, "department_sales", sales(0, days[0], [1.0] * len(days))
    )
    calendar = run_sql(
        date_spine_dir, f"FROM ({sql.CALENDAR_FEATURES}) ORDER BY day"
    ).to_pydict()
    columns = {
        name: calendar[name]
        for name in calendar.keys() - {"department_id", "day", "year", "event_score"}
    }
    features = {}
    for name, values in (
        columns | dict(zip(spec.columns(), spec.matrices(cleaned)))
    ).items():
        values = np.where(np.isfinite(values), np.round(values, 8), np.nan)
        features |= (
            {name: values}
            if values.ndim == 1
            else {f"{name}[{i}]": x for i, x in enumerate(values.T)}
        )
    return np.array(days), features, np.log1p(np.maximum(cleaned, 0))


def to_tree_nodes(node_rows, feature_names):
    return [
        row
        | {
            "rows": row["days"],
            "feature": row["feature"] and feature_names.index(row["feature"]),
        }
        for row in node_rows
    ]


def reference_arima(w, coefficients, horizon=0):
    """Return the one-step errors and the forecast of the differenced series w. Coefficients may be arrays of candidates."""
    ar, seasonal_ar, ma, seasonal_ma = coefficients
    values, errors = [0.0] * 31, [0.0] * 31
    for day in range(len(w) + horizon):
        predicted = (
            ar * values[-1] + seasonal_ar * values[-30] - ar * seasonal_ar * values[-31]
        )
        predicted += (
            ma * errors[-1] + seasonal_ma * errors[-30] + ma * seasonal_ma * errors[-31]
        )
        values.append(w[day] if day < len(w) else predicted)
        errors.append(values[-1] - predicted)
    return np.array(errors[31:]), values[31 + len(w) :]


def test_fit_arima_recovers_known_coefficients(spark):
    true_coefficients = (0.5, -0.3, 0.4, -0.6)
    shocks = np.random.default_rng(1).normal(size=6000)
    # Swapping and negating the AR and MA coefficients inverts the filter, so it generates a series from the shocks.
    w, _ = reference_arima(
        shocks, [-c for c in (*true_coefficients[2:], *true_coefficients[:2])]
    )
    values = np.cumsum(np.cumsum(w.reshape(-1, 30), axis=0)).tolist()
    rows = [
        *sales(1, date(2000, 1, 1), values),
        *sales(2, date(2016, 3, 1), values[:200]),
    ]
    rows += sales(3, date(2016, 1, 1), [5.0] * 200)
    series_df = frame(spark, rows, "day date, k int, line string, value double")
    (fit,) = records(fit_arima(series_df, ["k"], date(2016, 6, 1), 30))
    assert [fit[name] for name in COEFFICIENTS] == pytest.approx(
        true_coefficients, abs=0.04
    )


def test_arima_beats_grid_search_and_matches_reference_forecast(spark, data_dir):
    rows = index_by_key(
        jobs.seasonal_arima_forecast(spark, data_dir), "department_id", "day"
    )
    model_errors = index_by_key(
        jobs.residual_model_errors(spark, data_dir), "department_id", "model"
    )
    grid = np.array(
        list(product(np.linspace(-COEFFICIENT_BOUND, COEFFICIENT_BOUND, 9), repeat=4))
    ).T
    for department, daily_sales in load_daily_sales(data_dir).items():
        x = np.array([amount for day, amount in daily_sales.items() if day.year < 2023])
        diffs = np.diff(residuals := x[364:] - x[:-364])
        w = np.diff(diffs[30:-365] - diffs[:-395])
        if (
            date(2022, 12, 31) not in daily_sales
            or len(w) < 100
            or np.abs(w).max() <= 0.005
        ):
            continue
        department_rows = [
            rows.pop(
                (department, date.fromordinal(date(2023, 1, 1).toordinal() + offset))
            )
            for offset in range(284)
        ]
        coefficients = np.array([department_rows[0][name] for name in COEFFICIENTS])
        perturbed = (
            (coefficients + 0.002 * np.vstack([np.eye(4), -np.eye(4)]))
            .clip(-COEFFICIENT_BOUND, COEFFICIENT_BOUND)
            .T
        )
        (errors, future_w), forecast = (
            reference_arima(w, coefficients, 365 + 284),
            diffs[:-365].tolist(),
        )
        assert np.abs(coefficients).max() <= COEFFICIENT_BOUND
        assert (errors**2).sum() <= (
            reference_arima(w, np.hstack([grid, perturbed]))[0] ** 2
        ).sum(axis=0).min() * (1 + 1e-6)
        for step in future_w:
            forecast.append(step + forecast[-1] + forecast[-30] - forecast[-31])
        test_errors = forecast[-649:-284] - diffs[-365:]
        residual_forecast = residuals[-1] + np.cumsum(forecast[-284:])
        expected = {
            "base_forecast": x[-364:-80],
            "diff_forecast": forecast[-284:],
            "residual_forecast": residual_forecast,
        }
        for name, values in (
            expected | {"total_forecast": x[-364:-80] + residual_forecast}
        ).items():
            assert [row[name] for row in department_rows] == pytest.approx(
                values, abs=1e-4
            )
        for row in (department_rows[0], model_errors[department, "arima"]):
            assert (row["test_mae"], row["test_mse"]) == pytest.approx(
                (np.abs(test_errors).mean(), (test_errors**2).mean())
            )
        candidates = [
            model_errors[department, model]
            for model in ("no_change", "autoregression", "arima")
        ]
        assert candidates[0]["test_mse"] == pytest.approx((diffs[-365:] ** 2).mean())
        assert [row for row in candidates if row["is_best"]] == [
            min(candidates, key=lambda row: row["test_mse"])
        ]
    assert model_errors and not rows
