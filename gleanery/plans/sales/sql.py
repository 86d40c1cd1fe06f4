"""DuckDB SQL equivalents of the sales jobs, where expressible in SQL. Series are stored as integer cents."""

from gleanery.plans.sql_fragments import nearest


def _daily_series_sql(condition: str = "true") -> str:
    return f"""
    WITH sums AS (
        SELECT department_id, order_date AS day,
               round(100 * sum(gross_sales::DECIMAL(28,6)))::BIGINT AS cents
        FROM (SELECT * REPLACE (if(isfinite(gross_sales), gross_sales, NULL) AS gross_sales)
              FROM department_sales)
        WHERE department_id IS NOT NULL AND order_date IS NOT NULL AND {condition} GROUP BY ALL
    )
    SELECT department_id, day, coalesce(cents, 0) AS c, c / 100 AS x
    FROM (SELECT department_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
          FROM sums GROUP BY department_id)
    LEFT JOIN sums USING (department_id, day)"""


def _percentile_sql(percentile: int) -> str:
    """Return SQL for a percentile of the sorted list ``cs``, scaled by 100 so that it stays an integer."""
    scaled_index = f"({percentile} * (len(cs) - 1))"
    return f"cs[{scaled_index} // 100 + 1] * (100 - {scaled_index} % 100) + cs[({scaled_index} + 99) // 100 + 1] * ({scaled_index} % 100)"


def _with_percentiles(series_sql: str, *percentiles: int) -> str:
    return f"""
    WITH series AS ({series_sql})
    SELECT * FROM series JOIN (
        SELECT department_id, {", ".join(f"{_percentile_sql(percentile)} AS p{percentile}" for percentile in percentiles)}
        FROM (SELECT department_id, list(c ORDER BY c) AS cs FROM series GROUP BY department_id)
    ) USING (department_id)"""


DAILY_SALES = _daily_series_sql()

PREPARED_SERIES = f"""
WITH history AS ({_with_percentiles(_daily_series_sql("order_date < DATE '2024-01-01'"), 3, 97)})
SELECT department_id, day, x AS gross_sales,
       CASE WHEN 100 * c < p3 OR 100 * c > p97 THEN avg(x) OVER (PARTITION BY department_id) ELSE x END
           AS cleaned,
       false AS is_future
FROM history
UNION ALL
SELECT department_id, unnest(generate_series(max(day) + 1, DATE '2024-12-31', INTERVAL 1 DAY))::DATE,
       0, 0, true
FROM history GROUP BY department_id
"""

SALES_OUTLIERS = f"""
SELECT department_id, day, x AS gross_sales, 100 * c NOT BETWEEN low AND high AS is_outlier,
       CASE WHEN 100 * c < low THEN (low - 100 * c) / nullif(p75 - p25, 0)
            WHEN 100 * c > high THEN (100 * c - high) / nullif(p75 - p25, 0) ELSE 0 END AS outlier_weight,
       CASE WHEN inlier THEN x ELSE avg(x) FILTER (inlier) OVER (PARTITION BY department_id) END AS replaced,
       100 * c BETWEEN p10 AND p90 AS is_central
FROM (SELECT *, p25 - 3 * (p75 - p25) AS low, p75 + 3 * (p75 - p25) AS high,
             100 * c BETWEEN p25 - 1.5 * (p90 - p10) AND p75 + 1.5 * (p90 - p10) AS inlier
      FROM ({_with_percentiles(DAILY_SALES, 10, 25, 75, 90)}))
"""


def _with_events(days_sql: str) -> str:
    """Add the Easter date (Oudin's algorithm) and ``ahead``, the number of days until each of the five events."""
    return f"""
    SELECT *, [make_date(y, 12, 25) - day, make_date(y, 10, 12) - day,
               make_date(y, 11, 22 + (12 - isodow(make_date(y, 11, 1))) % 7) - day,
               easter - 47 - day, easter - day] AS ahead
    FROM (SELECT *, year(day) AS y, y // 100 AS century,
                 (century - century // 4 - (century - (century - 17) // 25) // 3 + 19 * (y % 19) + 15) % 30
                     AS epact,
                 epact - (epact // 28) * (1 - (29 // (epact + 1)) * ((21 - y % 19) // 11)) AS moon,
                 make_date(y, 3, 28) + (moon - (y + y // 4 + moon + 2 - century + century // 4) % 7)::INT
                     AS easter
          FROM ({days_sql}))"""


_EVENTS = ["christmas", "childrens_day", "black_friday", "carnival", "easter"]
_SALES_DAYS = """SELECT DISTINCT department_id, order_date AS day FROM department_sales
                 WHERE department_id IS NOT NULL AND order_date IS NOT NULL"""

CALENDAR_FEATURES = f"""
SELECT department_id, day, y::INT AS year, month(day)::INT AS month, dayofmonth(day)::INT AS day_of_month,
       dayofyear(day)::INT AS day_of_year, week(day)::INT AS iso_week, isodow(day)::INT AS weekday,
       (isodow(day) > 5)::INT AS is_weekend, (month(day - 1) <> month(day))::INT AS is_month_start,
       (month(day + 1) <> month(day))::INT AS is_month_end,
       (strftime(day, '%d/%m') IN ('01/01', '21/04', '01/05', '07/09', '12/10', '02/11', '15/11', '25/12')
        OR day + 2 = easter OR y >= 2024 AND strftime(day, '%d/%m') = '20/11')::INT AS is_holiday,
       flags AS event_flags,
       list_dot_product(flags::DOUBLE[], [1, 0.5, 1, 0.5, 3, 2, 1, 0.5, 2, 1]::DOUBLE[]) AS event_score,
       [(isodow(day) = i)::INT FOR i IN range(1, 8)] AS weekday_flags,
       [(month(day) = i)::INT FOR i IN range(1, 13)] AS month_flags
FROM (SELECT *, flatten([[(a = 0)::INT, (a BETWEEN 1 AND 5)::INT] FOR a IN ahead]) AS flags
      FROM ({_with_events(_SALES_DAYS)}))
"""

EVENT_WEIGHTS = f"""
SELECT * EXCLUDE (least), CASE WHEN least > 0 THEN round_even(mean_sales / least, 0)::BIGINT END AS weight
FROM (
    SELECT department_id, if(a = 0, '', 'pre_') || event AS flag, count(*) AS days,
           avg(c) / 100 AS mean_sales, min(avg(c) / 100) OVER (PARTITION BY department_id) AS least
    FROM (SELECT *, unnest(ahead) AS a, unnest({_EVENTS}) AS event FROM ({_with_events(DAILY_SALES)}))
    WHERE a BETWEEN 0 AND 5 GROUP BY department_id, flag
)
"""

LEARNED_EVENT_SCORES = f"""
SELECT department_id, day, coalesce(sum(weight), 0)::BIGINT AS event_score
FROM (SELECT department_id, day, CASE WHEN a = 0 THEN event WHEN a BETWEEN 1 AND 5 THEN 'pre_' || event END AS flag
      FROM (SELECT *, unnest(ahead) AS a, unnest({_EVENTS}) AS event FROM ({_with_events(DAILY_SALES)})))
LEFT JOIN ({EVENT_WEIGHTS}) USING (department_id, flag)
GROUP BY department_id, day
"""


def _relative_error_sql(forecast: str, actual: str) -> str:
    return f"{nearest(f'10000 * abs({forecast} - {actual})', f'abs({actual})')} / 1e4"


YEARLY_ERRORS = f"""
WITH series AS ({DAILY_SALES}), years AS (
    SELECT t.department_id, year(t.day)::INT AS year, count(*) AS days, avg(abs(t.x - f.x)) AS mae,
           avg((t.x - f.x) ** 2) AS mse, sqrt(mse) AS rmse, avg(abs((t.x - f.x) / nullif(t.x, 0))) AS mape,
           {_relative_error_sql("sum(f.c)", "sum(t.c)")} AS total_error
    FROM series t JOIN series f ON f.department_id = t.department_id AND f.day = t.day - 364 GROUP BY 1, 2
)
SELECT y.*, abs(y.mse - p.mse) / nullif(p.mse, 0) AS mse_gap
FROM years y LEFT JOIN years p ON p.department_id = y.department_id AND p.year = y.year - 1
"""

MONTHLY_ERRORS = f"""
WITH days AS (
    SELECT *, lag(c, 364) OVER w AS base, lag(c, 30) OVER w - lag(c, 394) OVER w AS miss
    FROM ({DAILY_SALES}) WINDOW w AS (PARTITION BY department_id ORDER BY day)
), sums AS (
    SELECT department_id, date_trunc('month', day)::DATE AS month, sum(c) AS a, sum(base) AS b, sum(miss) AS r
    FROM days WHERE day >= DATE '2023-01-01' AND miss IS NOT NULL GROUP BY 1, 2
), months AS (
    SELECT department_id, month, a / 100 AS actual, b / 100 AS base, r / 100 AS residual,
           (b + r) / 100 AS total, {_relative_error_sql("b", "a")} AS base_error,
           {_relative_error_sql("b + r", "a")} AS final_error
    FROM sums
)
SELECT *, avg(base_error) OVER w AS base_mean, stddev_samp(base_error) OVER w AS base_std,
       avg(final_error) OVER w AS final_mean, stddev_samp(final_error) OVER w AS final_std,
       quantile_cont(final_error, 0.25) OVER w AS final_p25, median(final_error) OVER w AS final_p50,
       quantile_cont(final_error, 0.75) OVER w AS final_p75
FROM months WINDOW w AS (PARTITION BY department_id)
"""

RESIDUAL_SERIES = f"""
WITH series AS ({DAILY_SALES}), residuals AS (
    SELECT department_id, day, coalesce(x - f, avg(x - f) OVER (PARTITION BY department_id)) AS residual,
           x IS NULL OR f IS NULL AS is_filled
    FROM series FULL JOIN (SELECT department_id, day + 364 AS day, x AS f FROM series)
         USING (department_id, day)
    QUALIFY day > min(day) OVER (PARTITION BY department_id)
)
SELECT *, residual - lag(residual) OVER w AS first_diff,
       residual - 2 * lag(residual) OVER w + lag(residual, 2) OVER w AS second_diff,
       CASE WHEN row_number() OVER w >= 12 THEN avg(residual) OVER recent END AS rolling_mean,
       CASE WHEN row_number() OVER w >= 12 THEN stddev_samp(residual) OVER recent END AS rolling_std
FROM residuals
WINDOW w AS (PARTITION BY department_id ORDER BY day),
       recent AS (PARTITION BY department_id ORDER BY day ROWS 11 PRECEDING)
"""

SEASONAL_COMPONENTS = f"""
WITH trends AS (
    SELECT *, row_number() OVER w % 30 AS phase,
           CASE WHEN count(*) OVER (w ROWS BETWEEN 15 PRECEDING AND 15 FOLLOWING) = 31
                THEN (avg(x) OVER (w ROWS BETWEEN 15 PRECEDING AND 14 FOLLOWING)
                      + avg(x) OVER (w ROWS BETWEEN 14 PRECEDING AND 15 FOLLOWING)) / 2 END AS trend
    FROM ({DAILY_SALES}) WINDOW w AS (PARTITION BY department_id ORDER BY day)
    QUALIFY count(*) OVER (PARTITION BY department_id) >= 60
), phases AS (
    SELECT department_id, phase,
           avg(x - trend) - avg(avg(x - trend)) OVER (PARTITION BY department_id) AS seasonal
    FROM trends GROUP BY department_id, phase
)
SELECT department_id, day, x AS gross_sales, trend, seasonal, x - trend - seasonal AS remainder
FROM trends JOIN phases USING (department_id, phase)
"""
