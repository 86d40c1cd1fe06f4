"""Test the sales jobs against reference SQL or NumPy implementations of the textbook formulas."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import NormalDist

import numpy as np
import pytest

from gleanery.operators.diagnostics import unit_root_p_value
from gleanery.operators.series import build_daily_series
from gleanery.plans.sales import jobs, sql
from gleanery.session import SHUFFLE_PARTITIONS_KEY, setting
from gleanery.sources.tables import read_table
from gleanery.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows,
    assert_dataframes_equal,
    read_csv_rows,
    frame,
    index_by_key,
    records,
    run_sql,
    read_table_rows,
    write_table,
)

JOB_SQL_PAIRS = [
    (jobs.daily_sales_series, sql.PREPARED_SERIES),
    (jobs.calendar_features, sql.CALENDAR_FEATURES),
    (jobs.event_weights, sql.EVENT_WEIGHTS),
    (jobs.learned_event_scores, sql.LEARNED_EVENT_SCORES),
    (jobs.sales_outliers, sql.SALES_OUTLIERS),
    (jobs.forecast_error_metrics, sql.YEARLY_ERRORS),
    (jobs.monthly_error_report, sql.MONTHLY_ERRORS),
    (jobs.residual_series, sql.RESIDUAL_SERIES),
    (jobs.seasonal_components, sql.SEASONAL_COMPONENTS),
]
NOISY, CONSTANT, RISING, ONE_DAY, SPARSE, SHORT = range(6)


def sales(department, start_date, amounts):
    return [
        (start_date + timedelta(days=i), department, "x", amount)
        for i, amount in enumerate(amounts)
    ]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    rng = np.random.default_rng(1)
    rows = sales(NOISY, date(2020, 1, 1), rng.normal(500, 200, 1200).round(2).tolist())
    rows += (
        sales(NOISY, date(2021, 1, 1), [math.nan, math.inf, None, 90_000.0, -700.0]) * 2
    )
    rows += sales(CONSTANT, date(2020, 1, 1), [0.1] * 1461)
    rows += sales(
        RISING, date(2022, 1, 1), [round(100_000 + 0.01 * day, 2) for day in range(500)]
    )
    rows += sales(ONE_DAY, date(2024, 11, 22), [None])
    rows += sales(SPARSE, date(2020, 2, 29), [1.0]) + sales(
        SPARSE, date(2020, 12, 31), [-2.0]
    )
    rows += sales(SHORT, date(2023, 12, 10), [float(day**2) for day in range(31)])
    rows += [(None, NOISY, "x", 5.0), (date(2022, 1, 1), None, "x", 5.0)]
    return write_table(tmp_path_factory.mktemp("sales"), "department_sales", rows)


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_daily_sales(folder):
    """Return daily sales as ``{department_id: {day: amount}}``, with days in ascending order."""
    series = defaultdict(dict)
    for row in run_sql(folder, f"{sql.DAILY_SALES} ORDER BY day").to_pylist():
        series[row["department_id"]][row["day"]] = row["x"]
    return series


def series_of(spark, folder, condition="true"):
    sales_df = read_table(spark, folder, "department_sales").filter(condition)
    return build_daily_series(sales_df, jobs.KEYS, "order_date", "gross_sales")


def cents(series):
    return np.rint(100 * np.array(list(series.values())))


@pytest.mark.parametrize(
    ("job", "statement"), JOB_SQL_PAIRS, ids=[job.__name__ for job, _ in JOB_SQL_PAIRS]
)
def test_job_matches_reference_sql(spark, folder, job, statement):
    assert_matches_sql(job(spark, folder), folder, statement, tolerance=1e-7)


def test_black_friday_is_the_fourth_friday(spark, odd_dir):
    row = (
        jobs.calendar_features(spark, odd_dir).filter("day = DATE'2024-11-22'").first()
    )
    assert (row["event_flags"], row["event_score"]) == (
        [0, 0, 0, 0, 1, 0, 0, 0, 0, 0],
        3,
    )


def test_decomposition_recovers_known_seasonality_with_odd_period(spark, tmp_path):
    seasonality = [3.0, -1.0, -2.0]
    amounts = [day + seasonality[day % 3] for day in range(12)]
    folder = write_table(
        tmp_path, "department_sales", sales(1, date(2020, 1, 1), amounts)
    )
    components_df = jobs.seasonal_components(spark, folder, period=3)
    expected = [
        (float(day) if 0 < day < 11 else None, seasonality[day % 3])
        for day in range(12)
    ]
    assert_rows(components_df.select("trend", "seasonal"), expected)


def test_rolling_stddev_keeps_precision_after_large_outlier(spark, tmp_path):
    folder = write_table(
        tmp_path,
        "department_sales",
        sales(1, date(2020, 1, 1), [1e9] + [1.0, 1.02] * 200),
    )
    last_row = (
        jobs.sales_feature_matrix(spark, folder).orderBy("day", ascending=False).first()
    )
    assert last_row["std_365"][1] == pytest.approx(0.02 / math.sqrt(2))


def test_random_splits_have_exact_sizes_and_are_uncorrelated_with_date(spark, folder):
    rows = records(jobs.forecast_splits(spark, folder))
    counts = Counter((row["department_id"], row["random_split"]) for row in rows)
    for department, n in Counter(row["department_id"] for row in rows).items():
        assert counts[department, "test"] == math.ceil(n / 5)
        assert counts[department, "validation"] == math.ceil((n - math.ceil(n / 5)) / 4)
    days, is_test = zip(
        *[(row["day"].toordinal(), row["random_split"] == "test") for row in rows]
    )
    assert abs(np.corrcoef(days, is_test)[0, 1]) < 0.06
    assert all(
        row["time_split"]
        == ["train", "test", "later"][np.sign(row["day"].year - 2022) + 1]
        for row in rows
    )


def reference_unit_root_test(y):
    def fit(lag, start):
        diffs = np.diff(y)
        design = np.array(
            [[1, y[t], *diffs[t - lag : t]] for t in range(start, len(diffs))]
        )
        coefficients, _, rank, _ = np.linalg.lstsq(design, diffs[start:])
        rss = ((diffs[start:] - design @ coefficients) ** 2).sum()
        if rank < lag + 2 or rss < 1e-6:
            raise np.linalg.LinAlgError
        variance = (
            rss / (len(design) - lag - 2) * (np.linalg.pinv(design)[1] ** 2).sum()
        )
        return len(design) * math.log(rss / len(design)) + 2 * (lag + 2), coefficients[
            1
        ] / math.sqrt(variance)

    max_lag = math.ceil(12 * (len(y) / 100) ** 0.25)
    try:
        lag = min(range(max_lag + 1), key=lambda p: fit(p, max_lag)[0])
        statistic, n = fit(lag, lag)[1], len(y) - 1 - lag
    except np.linalg.LinAlgError:
        return (None,) * 5
    critical_value = -2.86154 - 2.8903 / n - 4.234 / n**2 - 40.04 / n**3
    return lag, n, statistic, critical_value, bool(statistic < critical_value)


def approximate_p_value(s):
    z = (
        2.1659 + 1.4412 * s + 0.038269 * s**2
        if s <= -1.61
        else 1.7339 + 0.93202 * s - 0.12745 * s**2 - 0.010368 * s**3
    )
    return 0.0 if s < -18.83 else 1.0 if s > 2.74 else NormalDist().cdf(z)


def test_unit_root_p_values_around_boundaries(spark):
    statistics = [-30.0, -18.83, -2.86154, -1.61, -1.6, 0.0, 2.74, 2.75]
    df = frame(spark, [(s,) for s in [*statistics, None]], "s double").coalesce(1)
    expected = [(s, approximate_p_value(s)) for s in statistics]
    assert_rows(df.withColumn("p", unit_root_p_value("s")), [*expected, (None, None)])
    assert approximate_p_value(-2.86154) == pytest.approx(0.05, abs=1e-4)


def test_unit_roots_of_mean_imputed_residuals_match_reference(spark, folder):
    expected = []
    for department, daily_sales in load_daily_sales(folder).items():
        if len(residuals := cents(daily_sales)[364:] - cents(daily_sales)[:-364]):
            level = np.pad(
                residuals.astype(float), (363, 364), constant_values=residuals.mean()
            )
            for variant, y in {"level": level, "difference": np.diff(level)}.items():
                lag, n, statistic, *_ = reference_unit_root_test(y)
                p = None if n is None else approximate_p_value(statistic)
                expected.append(
                    (
                        department,
                        variant,
                        lag,
                        n,
                        statistic,
                        p,
                        None if n is None else p < 0.05,
                    )
                )
    assert_rows(jobs.residual_unit_roots(spark, folder), expected, 1e-6)


def test_stationarity_test_matches_exhaustive_lag_search(spark, folder):
    expected = [
        (department, variant, *reference_unit_root_test(y))
        for department, daily_sales in load_daily_sales(folder).items()
        for variant, y in {
            "level": cents(daily_sales),
            "difference": np.diff(cents(daily_sales)),
        }.items()
        if len(daily_sales) >= 61
    ]
    assert_rows(jobs.stationarity_test(spark, folder), expected, 1e-6)


def test_autocorrelations_match_yule_walker_solution(spark, folder):
    expected = []
    for department, daily_sales in load_daily_sales(folder).items():
        diffs = np.diff(cents(daily_sales))
        if len(diffs) >= 82 and np.ptp(diffs):
            centered = diffs - diffs.mean()
            acf = np.correlate(centered, centered, "full")[len(centered) - 1 :][:41] / (
                centered @ centered
            )
            toeplitz = acf[abs(np.subtract.outer(range(40), range(40)))]
            pacf = [
                1.0,
                *[
                    np.linalg.solve(toeplitz[:k, :k], acf[1 : k + 1])[-1]
                    for k in range(1, 41)
                ],
            ]
            expected += [(department, lag, acf[lag], pacf[lag]) for lag in range(41)]
    assert_rows(jobs.autocorrelations(spark, folder), expected)


def test_seasonal_autoregression_matches_least_squares(spark, folder):
    expected, origin = [], date(2022, 12, 31)
    for department, daily_sales in load_daily_sales(folder).items():
        x = cents({day: value for day, value in daily_sales.items() if day <= origin})
        residuals = x[364:] - x[: max(len(x) - 364, 0)]
        diffs = list(np.diff(residuals) / 100)
        design = [
            [diffs[t - 1], diffs[t - 30], diffs[t - 31]] for t in range(31, len(diffs))
        ]
        if (
            origin in daily_sales
            and len(design) >= 100
            and np.linalg.matrix_rank(design) == 3
        ):
            coefficients = np.linalg.lstsq(design, diffs[31:])[0]
            level = residuals[-1] / 100
            for day in (origin + timedelta(days=offset) for offset in range(1, 285)):
                diffs.append(coefficients @ [diffs[-1], diffs[-30], diffs[-31]])
                level = level + diffs[-1]
                base = daily_sales[day - timedelta(days=364)]
                expected.append((department, day, base, diffs[-1], level, base + level))
    assert expected
    assert_rows(jobs.seasonal_autoregression(spark, folder), expected, 1e-6)


def test_exponential_fit_has_zero_squared_error_gradient(spark, folder):
    fits = index_by_key(jobs.exponential_growth_fit(spark, folder), "department_id")
    t = np.arange(1, 22)
    for department, daily_sales in load_daily_sales(folder).items():
        y = np.cumsum(
            [
                value
                for day, value in daily_sales.items()
                if date(2020, 2, 29) <= day <= date(2020, 3, 20)
            ]
        )
        assert (department in fits) == (len(y) == 21 and y.min() > 0)
        if fit := fits.get(department):
            fitted = fit["a"] * np.exp(fit["b"] * t)
            assert [
                (y - fitted) @ fitted,
                (y - fitted) @ (t * fitted),
            ] == pytest.approx([0, 0], abs=1e-9 * (y @ y))
            assert fit["difference"] == pytest.approx(
                y[-1] - fitted[-1], abs=1e-9 * y[-1]
            )


def beats_mean_baseline(rows, series, forecast_start):
    def log_scale(value):
        return math.log1p(max(value, 0))

    means = {
        key: np.mean(
            [log_scale(x) for day, x in daily_sales.items() if day < forecast_start]
            or [0]
        )
        for key, daily_sales in series.items()
    }
    observed_rows = [row for row in rows if row["actual"] is not None]
    model_error = np.mean(
        [
            abs(log_scale(row["actual"]) - log_scale(row["forecast"]))
            for row in observed_rows
        ]
    )
    return model_error < 0.8 * np.mean(
        [
            abs(log_scale(row["actual"]) - means[row["department_id"]])
            for row in observed_rows
        ]
    )


def test_boosted_forecast_beats_mean_baseline_without_data_leakage(
    spark, small_dir, tmp_path, reported
):
    forecast_df = jobs.boosted_sales_forecast(spark, small_dir)
    rows = records(forecast_df)
    assert len(rows) == 366 and min(row["forecast"] for row in rows) >= 0
    assert beats_mean_baseline(rows, load_daily_sales(small_dir), date(2024, 1, 1))
    assert {"mae", "mse", "rmse", "mape"} < set(reported("boosted_forecast"))
    assert reported("boosted_forecast")["trees"] < 800

    modified_rows = read_table_rows(small_dir, "department_sales")[::-1]
    for row in modified_rows:
        if row["order_date"] and row["order_date"].year == 2024:
            row["gross_sales"] = 1e6
    rerun_df = jobs.boosted_sales_forecast(
        spark, write_table(tmp_path, "department_sales", modified_rows)
    )
    assert_dataframes_equal(rerun_df.drop("actual"), forecast_df.drop("actual"))


def test_hybrid_forecast_writes_output_tables(spark, small_dir, out):
    rows = records(jobs.hybrid_sales_forecast(spark, small_dir, out))
    assert len(rows) == 284 and beats_mean_baseline(
        rows, load_daily_sales(small_dir), date(2023, 1, 1)
    )
    assert all(
        row["total_forecast"] == row["forecast"] + row["residual_forecast"]
        for row in rows
    )
    assert len({row["residual_forecast"] for row in rows}) > 30
    warehouse = Warehouse(spark, out)
    tables = ("sales_forecast", "residual_stationarity", "residual_autocorrelation")
    assert [warehouse.read(table).count() for table in tables] == [284, 2, 41]
    monthly_rows = [
        row
        for file_rows in read_csv_rows(warehouse, "monthly_errors_csv")
        for row in file_rows
    ]
    assert len(monthly_rows) == 10 and all(
        "," in row["final_error"] for row in monthly_rows
    )


def test_hybrid_forecast_handles_constant_series(spark, tmp_path):
    folder = write_table(
        tmp_path, "department_sales", sales(1, date(2021, 1, 1), [8.0] * 730)
    )
    assert_rows(
        jobs.hybrid_sales_forecast(spark, folder).drop("day").distinct(),
        [(1, 8.0, None, 0.0, 8.0)],
    )


def test_boosted_forecast_is_independent_of_shuffle_partition_count(spark, data_dir):
    forecast_df = jobs.boosted_sales_forecast(spark, data_dir)
    assert forecast_df.select("department_id").distinct().count() > 3
    assert beats_mean_baseline(
        records(forecast_df), load_daily_sales(data_dir), date(2024, 1, 1)
    )
    with setting(spark, SHUFFLE_PARTITIONS_KEY, 3):
        assert_dataframes_equal(
            jobs.boosted_sales_forecast(spark, data_dir), forecast_df
        )


def test_boosted_forecast_learns_custom_holiday_despite_early_outlier_date(
    spark, tmp_path
):
    days = [date(2021, 1, 1) + timedelta(days=n) for n in range(1095)]
    rules = [
        {
            "name": f"fair{m}",
            "kind": "holiday",
            "month": m,
            "weekday": 1 + m % 7,
            "nth": 2,
        }
        for m in range(1, 13)
    ]
    amounts = [
        10.0 if day.weekday() == day.month % 7 and 8 <= day.day <= 14 else 100.0
        for day in days
    ]
    rows = (
        sales(1, days[0], amounts)
        + sales(2, days[0], amounts)
        + sales(2, date(1990, 1, 1), [1.0])
    )
    folder = write_table(tmp_path, "department_sales", rows)
    forecasts = index_by_key(
        jobs.boosted_sales_forecast(spark, folder, rules=rules), "department_id", "day"
    )
    assert len(forecasts) == 2 * 366
    assert [
        round(forecasts[1, date(2024, 3, day)]["forecast"], -1) for day in (13, 14, 15)
    ] == [100, 10, 100]
