"""Entry points for the sales jobs. Each department is treated as a separate time series."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.draws import DEFAULT_SEED
from gleanery.operators import outliers, series
from gleanery.operators.history import HistorySpec, history_features
from gleanery.operators.relational import conform_to_schema
from gleanery.operators.subtrees import TreeSettings
from gleanery.operators.tree_boosting import boost_trees, explain, predict
from gleanery.operators.trees import Boosting
from gleanery.plans.sales import (
    analysis,
    boosting,
    calendar,
    correction,
    evaluation,
    tree_inputs,
)
from gleanery.plans.sales.calendar import BRAZIL, STORE_CALENDAR, Rules
from gleanery.plans.sales.evaluation import SEASON_DAYS
from gleanery.session import (
    broadcast_if_small,
    run_concurrently,
    materialize,
    materialize_parquet,
)
from gleanery.sources.tables import read_table
from gleanery.sources.warehouse import Warehouse, log_metrics

KEYS = ["department_id"]
# Inclusive date ranges for the plan year and for the residual correction's evaluation period.
PLAN_YEAR = (date(2024, 1, 1), date(2024, 12, 31))
TRIAL_PERIOD = (date(2023, 1, 1), date(2023, 10, 11))
# Lag features repeat each value many times. Parquet dictionary-encodes a column only while its dictionary fits in 1 MB,
# a limit that eight smoothed values per day reach after 16,384 days. The lower value leaves headroom for partition skew.
FEATURE_TASK_DAYS = 8_000

FORECAST_SCHEMA = """
    department_id bigint, day date, forecast double, actual double, residual_forecast double,
    total_forecast double"""
NODE_SCHEMA = """
    node int, days bigint, value double, feature string, threshold double, null_left boolean, gain double,
    validation_rmse double"""


def _load_daily_series(
    spark: SparkSession,
    data_dir: str,
    before: date | None = None,
    task_days: int | None = None,
) -> DataFrame:
    sales = read_table(spark, data_dir, "department_sales")
    if before:
        sales = sales.filter(f"order_date < DATE'{before}'")
    return series.build_daily_series(
        sales, KEYS, "order_date", "gross_sales", task_days
    )


def _load_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "department_sales")
        .selectExpr(*KEYS, "order_date AS day")
        .dropna()
        .distinct()
    )


def daily_sales_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: tuple[date, date] = PLAN_YEAR,
) -> DataFrame:
    """Build and export gap-filled daily sales, with outliers replaced and the forecast horizon appended."""
    history = outliers.replace_tails(
        _load_daily_series(spark, data_dir, before=horizon[0]), KEYS, "cleaned"
    )
    daily_df = series.extend_horizon(
        history, KEYS, horizon[1], fill=0
    ).withColumnRenamed("value", "gross_sales")
    daily_df = materialize(daily_df)
    Warehouse(spark, output_dir).export_csv(
        "daily_sales_csv", daily_df, decimal_comma=True
    )
    return daily_df


def calendar_features(
    spark: SparkSession, data_dir: str, rules: Rules = BRAZIL
) -> DataFrame:
    """Add calendar, holiday and shopping-event features to each department's sales dates."""
    return calendar.with_calendar(_load_sales_days(spark, data_dir), rules)


def holiday_calendar(
    spark: SparkSession, data_dir: str, rules: Rules = STORE_CALENDAR
) -> DataFrame:
    """List the holiday and event dates in the years each department covers, with the sales on each date.

    The same ``rules`` can be passed to the calendar feature, event weight and forecast jobs.
    """
    return calendar.dated_rules(
        _load_daily_series(spark, data_dir), KEYS, rules
    ).withColumnRenamed("value", "sales")


def event_weights(
    spark: SparkSession, data_dir: str, rules: Rules = BRAZIL
) -> DataFrame:
    """Estimate each department's sales uplift for every shopping event and its lead-up period."""
    return calendar.learn_event_weights(
        _load_daily_series(spark, data_dir), KEYS, rules
    )


def learned_event_scores(
    spark: SparkSession, data_dir: str, rules: Rules = BRAZIL
) -> DataFrame:
    """Compute a daily shopping-event score using the weights learned for each department."""
    daily_df = _load_daily_series(spark, data_dir)
    return calendar.score_events(
        daily_df, calendar.learn_event_weights(daily_df, KEYS, rules), KEYS, rules
    )


def sales_feature_matrix(
    spark: SparkSession, data_dir: str, spec: HistorySpec = HistorySpec()
) -> DataFrame:
    """Compute the lag, rolling and smoothed history features and the log-transformed target for each day."""
    features = history_features(
        _load_daily_series(spark, data_dir, task_days=FEATURE_TASK_DAYS), KEYS, spec
    )
    return features.selectExpr(*KEYS, "day", "log1p(value) AS target", *spec.columns())


def sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag, weight, replace and trim outliers in each department's daily sales."""
    return outliers.assess_outliers(
        _load_daily_series(spark, data_dir), KEYS
    ).withColumnRenamed("value", "gross_sales")


def forecast_splits(
    spark: SparkSession, data_dir: str, test_year: int = 2022, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each department's sales dates to a time-based split and a random 60/20/20 split."""
    dates_df = _load_sales_days(spark, data_dir)
    dates_df = evaluation.with_time_split(
        dates_df, "time_split", date(test_year, 1, 1), date(test_year, 12, 31)
    )
    return evaluation.with_random_split(dates_df, KEYS, "random_split", seed)


def seasonal_components(
    spark: SparkSession, data_dir: str, period: int = SEASON_DAYS
) -> DataFrame:
    """Decompose each department's daily sales into trend, seasonal and remainder components."""
    return series.decompose(
        _load_daily_series(spark, data_dir), KEYS, period
    ).withColumnRenamed("value", "gross_sales")


def stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each department's sales and their first differences for a unit root."""
    return analysis.compute_stationarity(_load_daily_series(spark, data_dir), KEYS)


def autocorrelations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation and partial autocorrelation of each department's differenced sales."""
    return analysis.compute_diff_autocorrelation(
        _load_daily_series(spark, data_dir), KEYS
    )


def exponential_growth_fit(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2020, 2, 29),
    last: date = date(2020, 3, 20),
) -> DataFrame:
    """Fit an exponential curve to cumulative sales over a period and report the residual on the last day."""
    return analysis.fit_cumulative_growth(
        _load_daily_series(spark, data_dir), KEYS, first, last
    )


def forecast_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the seasonal naive baseline (sales 52 weeks earlier) per department and year."""
    return evaluation.yearly_error_metrics(
        evaluation.baseline_backtest(_load_daily_series(spark, data_dir), KEYS), KEYS
    )


def monthly_error_report(
    spark: SparkSession, data_dir: str, since: date = TRIAL_PERIOD[0]
) -> DataFrame:
    """Compare the baseline's monthly errors with and without correction by the previous season's residual."""
    backtest = evaluation.baseline_backtest(_load_daily_series(spark, data_dir), KEYS)
    return evaluation.monthly_errors(backtest.filter(f"day >= DATE'{since}'"), KEYS)


def residual_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align sales with the baseline, and derive the residuals, their differences and rolling statistics."""
    daily_df = _load_daily_series(spark, data_dir)
    return evaluation.residual_profile(
        daily_df, evaluation.baseline_forecast(daily_df, KEYS), KEYS
    )


def seasonal_autoregression(
    spark: SparkSession, data_dir: str, horizon: tuple[date, date] = TRIAL_PERIOD
) -> DataFrame:
    """Correct the baseline with a seasonal autoregression on its differenced residuals.

    Departments whose residuals cannot be fitted are excluded.
    """
    daily_df = _load_daily_series(spark, data_dir)
    residuals = correction.compute_residuals(
        evaluation.baseline_backtest(daily_df, KEYS), KEYS
    )
    corrected_df = correction.apply_ar_correction(
        evaluation.baseline_forecast(daily_df, KEYS), residuals, KEYS, *horizon
    )
    return corrected_df.filter("diff_forecast IS NOT NULL").withColumnRenamed(
        "forecast", "base_forecast"
    )


def seasonal_arima_forecast(
    spark: SparkSession, data_dir: str, horizon: tuple[date, date] = TRIAL_PERIOD
) -> DataFrame:
    """Correct the baseline with a seasonal ARIMA on its differenced residuals, tested on the preceding year.

    Unlike ``seasonal_autoregression``, the model has moving-average terms. Departments without a fit are excluded.
    """
    daily_df = _load_daily_series(spark, data_dir)
    residuals = correction.compute_residuals(
        evaluation.baseline_backtest(daily_df, KEYS), KEYS
    )
    corrected_df = correction.apply_arima_correction(
        evaluation.baseline_forecast(daily_df, KEYS), residuals, KEYS, *horizon
    )
    return corrected_df.withColumnRenamed("forecast", "base_forecast")


def residual_model_errors(
    spark: SparkSession, data_dir: str, start: date = TRIAL_PERIOD[0]
) -> DataFrame:
    """Compare the ARIMA, autoregression and no-change residual models over the year before ``start``."""
    backtest = evaluation.baseline_backtest(_load_daily_series(spark, data_dir), KEYS)
    return correction.compare_models(
        correction.compute_residuals(backtest, KEYS), KEYS, start
    )


def residual_unit_roots(
    spark: SparkSession, data_dir: str, level: float = 0.05
) -> DataFrame:
    """Compute unit-root p-values for the baseline residuals and their first differences, to decide on differencing."""
    return analysis.compute_residual_unit_roots(
        _load_daily_series(spark, data_dir), KEYS, level
    )


def _load_eligible_history(
    spark: SparkSession, data_dir: str, before: date
) -> DataFrame:
    """Load daily sales prior to ``before`` for departments with enough history to forecast."""
    departments = (
        boosting.taking_part(_load_daily_series(spark, data_dir), KEYS, before)
        .select(*KEYS)
        .distinct()
    )
    return _load_daily_series(spark, data_dir, before).join(
        departments, KEYS, "left_semi"
    )


def _build_model_inputs(
    spark: SparkSession, data_dir: str, horizon: tuple[date, date], rules: Rules
) -> DataFrame:
    return boosting.model_days(
        boosting.taking_part(_load_daily_series(spark, data_dir), KEYS, horizon[0]),
        KEYS,
        *horizon,
        rules,
    )


def _fit_base_forecast(inputs_df: DataFrame, settings: Boosting) -> DataFrame:
    fit_result = boosting.fit_forecast(inputs_df, KEYS, HistorySpec(), settings)
    if errors := fit_result.log_errors():
        log_metrics(
            "boosted_forecast",
            trees=fit_result.models.agg(F.avg(F.size("trees"))).first()[0],
            **errors["test"],
        )
    return fit_result.days


def forecast_learning_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    validation_year: int = PLAN_YEAR[0].year - 1,
    settings: Boosting = Boosting(),
    rules: Rules = BRAZIL,
) -> DataFrame:
    """Report the forecast error across all departments for each boosting round, until early stopping.

    Training uses the data before ``validation_year``. The trees from the best round are saved as ``sales_model``.
    """
    cutoff = date(validation_year + 1, 1, 1)
    inputs_df = boosting.model_days(
        _load_eligible_history(spark, data_dir, cutoff),
        KEYS,
        cutoff,
        cutoff - timedelta(days=1),
        rules,
    )
    curve, models = boosting.learning_curve(
        inputs_df, KEYS, date(validation_year, 1, 1), settings
    )
    Warehouse(spark, output_dir).write("sales_model", models)
    return curve


def deep_forecast_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    plan_year: int = PLAN_YEAR[0].year,
    rules: Rules = BRAZIL,
    spec: HistorySpec = HistorySpec(),
    **settings: float,
) -> DataFrame:
    """Train deep, regularised boosted trees per department, and publish their nodes for scoring and audit.

    The year before ``plan_year`` is the validation set for early stopping. The nodes are saved as ``sales_trees``, and
    the plan year's ``deep_sales_forecast`` is scored from that table. ``settings`` are passed to ``TreeSettings``:
    ``max_depth``, ``learning_rate``, ``min_child_rows``, the ``l1`` and ``l2`` penalties, and more.
    """
    warehouse = Warehouse(spark, output_dir)
    feature_names = tree_inputs.input_names(spec, rules)
    history = _load_eligible_history(spark, data_dir, date(plan_year, 1, 1))
    inputs_df = materialize_parquet(
        tree_inputs.tree_days(history, KEYS, date(plan_year, 12, 31), spec, rules)
    )
    fitted_trees = boost_trees(
        inputs_df.withColumn("is_train", F.year("day") < plan_year - 1),
        KEYS,
        TreeSettings(**settings),
    )
    saved_trees = warehouse.replace(
        "sales_trees", tree_inputs.with_feature_names(fitted_trees, feature_names)
    )
    future_df = inputs_df.filter(F.year("day") == plan_year).drop("target")
    predictions = predict(
        future_df, tree_inputs.with_feature_places(saved_trees, feature_names), KEYS
    )
    forecast_expr = "round(greatest(expm1(prediction), 0), 2) AS forecast"
    warehouse.write(
        "deep_sales_forecast", predictions.selectExpr(*KEYS, "day", forecast_expr)
    )
    return conform_to_schema(
        saved_trees, f"department_id bigint, tree int, {NODE_SCHEMA}"
    )


def forecast_contributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    plan_year: int = PLAN_YEAR[0].year,
    rules: Rules = BRAZIL,
    spec: HistorySpec = HistorySpec(),
    **settings: float,
) -> DataFrame:
    """Break down each day of the deep trees' forecast into contributions by feature family.

    A day's ``contribution`` values and its department's ``baseline`` sum to the log-scale prediction,
    ``log1p(forecast)``. Trees are loaded from ``output_dir`` and must have been trained with the same ``rules`` and
    ``spec``; if none exist, ``deep_forecast_trees`` is run first with ``settings``.
    """
    warehouse = Warehouse(spark, output_dir)
    feature_names = tree_inputs.input_names(spec, rules)
    if not warehouse.exists("sales_trees"):
        deep_forecast_trees(
            spark, data_dir, warehouse.root, plan_year, rules, spec, **settings
        )
    history = _load_eligible_history(spark, data_dir, date(plan_year, 1, 1))
    inputs_df = tree_inputs.tree_days(
        history, KEYS, date(plan_year, 12, 31), spec, rules
    )
    future_df = materialize_parquet(
        inputs_df.filter(F.year("day") == plan_year).drop("target")
    )
    contributions_df = explain(
        future_df,
        tree_inputs.with_feature_places(warehouse.read("sales_trees"), feature_names),
        KEYS,
    )
    prediction_expr = "aggregate(contributions, baseline, (total, x) -> total + x)"
    return contributions_df.withColumn(
        "forecast", F.expr(f"round(greatest(expm1({prediction_expr}), 0), 2)")
    ).select(
        *KEYS,
        "day",
        "forecast",
        "baseline",
        F.explode(tree_inputs.sums_by_family("contributions", feature_names)).alias(
            "family", "contribution"
        ),
    )


def pooled_sales_tree(
    spark: SparkSession,
    data_dir: str,
    validation_year: int = PLAN_YEAR[0].year - 1,
    max_depth: int = 5,
    min_days: int = 30,
    rules: Rules = BRAZIL,
) -> DataFrame:
    """Identify sales drivers across departments with one exact-split tree on calendar and year-lagged growth features.

    A node's ``value`` is the log-scale deviation of its rows from their department's training mean.
    """
    spec = HistorySpec(families=("growth",))
    end = date(validation_year, 12, 31)
    inputs_df = tree_inputs.tree_days(
        _load_eligible_history(spark, data_dir, end + timedelta(days=1)),
        KEYS,
        end,
        spec,
        rules,
    )
    inputs_df = materialize_parquet(
        inputs_df.withColumn("is_train", F.year("day") < validation_year)
    )
    train_means = materialize_parquet(
        inputs_df.groupBy(*KEYS).agg(
            F.expr("avg(if(is_train, cast(target as decimal(18,12)), NULL)) AS usual")
        )
    )
    pooled_df = inputs_df.join(
        broadcast_if_small(train_means, train_means.count()), KEYS
    ).selectExpr(
        "'all' AS departments", "inputs", "is_train", "target - usual AS target"
    )
    fitted_tree = boost_trees(
        pooled_df, ["departments"], TreeSettings(max_depth, 1, min_days, max_trees=1)
    )
    return conform_to_schema(
        tree_inputs.with_feature_names(
            fitted_tree, tree_inputs.input_names(spec, rules)
        ),
        NODE_SCHEMA,
    )


def boosted_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: tuple[date, date] = PLAN_YEAR,
    settings: Boosting = Boosting(),
    rules: Rules = BRAZIL,
) -> DataFrame:
    """Forecast each department's daily sales for a year with boosted trees, and log the test errors."""
    forecast_df = _fit_base_forecast(
        _build_model_inputs(spark, data_dir, horizon, rules), settings
    )
    return forecast_df.filter("split = 'future'").select(
        *KEYS, "day", "forecast", "actual"
    )


def hybrid_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: tuple[date, date] = TRIAL_PERIOD,
    settings: Boosting = Boosting(),
    rules: Rules = BRAZIL,
) -> DataFrame:
    """Publish a boosted forecast corrected by a seasonal autoregression on its residuals.

    Writes ``sales_forecast`` and the residual stationarity and autocorrelation tables, and exports the
    monthly errors. If a department's residuals cannot be fitted, its last residual is carried forward.
    """
    warehouse = Warehouse(spark, output_dir)
    base_df = _fit_base_forecast(
        _build_model_inputs(spark, data_dir, horizon, rules), settings
    )
    residuals = correction.compute_residuals(base_df.filter("split != 'future'"), KEYS)
    corrected_df = correction.apply_ar_correction(
        base_df.select(*KEYS, "day", "forecast", "actual"), residuals, KEYS, *horizon
    )
    published_df, *_ = run_concurrently(
        spark,
        lambda: warehouse.replace(
            "sales_forecast", conform_to_schema(corrected_df, FORECAST_SCHEMA)
        ),
        lambda: warehouse.write(
            "residual_stationarity", analysis.compute_stationarity(residuals, KEYS)
        ),
        lambda: warehouse.write(
            "residual_autocorrelation",
            analysis.compute_diff_autocorrelation(residuals, KEYS),
        ),
    )
    warehouse.export_csv(
        "monthly_errors_csv",
        evaluation.monthly_errors(published_df, KEYS),
        decimal_comma=True,
    )
    return published_df


def forecast_feature_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: int = 5,
    seed: int = DEFAULT_SEED,
    horizon: tuple[date, date] = PLAN_YEAR,
    parallel_trials: int = 5,
    rules: Rules = BRAZIL,
) -> DataFrame:
    """Run a random search over history feature subsets and keep the model with the lowest MSE over the horizon.

    Trials are evaluated only on horizon days with actual sales, all of which are held out from training. The
    best model is saved as ``best_sales_model`` with its feature lists. Use 50 trials for a thorough search.
    """
    inputs_df = _build_model_inputs(spark, data_dir, horizon, rules)
    fit_trial = partial(
        boosting.fit_forecast, inputs_df, KEYS, settings=Boosting(seed=seed)
    )
    specs = boosting.trial_specs(trials, seed)
    fits = run_concurrently(
        spark, *[partial(fit_trial, spec) for spec in specs], workers=parallel_trials
    )
    results = materialize(boosting.compare_trials(fits))
    best_trial = results.orderBy(F.asc_nulls_last("validation_mse"), "trial").first()
    if best_trial:
        best_fit = fits[best_trial["trial"]]
        metadata = {
            "schema": best_fit.models.schema.jsonValue(),
            "features": asdict(best_fit.spec),
        }
        Warehouse(spark, output_dir).publish(
            "best_sales_model", best_fit.models.write.parquet, note=metadata
        )
    return results.withColumn(
        "is_best", F.col("trial") == (best_trial["trial"] if best_trial else 0)
    )
