"""DuckDB SQL equivalents of the retail jobs."""

from gleanery.plans.sql_fragments import (
    parse_day_first_date,
    from_cents,
    nearest,
    trim_whitespace,
)

TYPED_LINES = f"""
SELECT DISTINCT order_id, {parse_day_first_date("day")} AS order_date, user_id, product_id,
       CASE WHEN regexp_full_match(amount, '-?[0-9]{{1,12}}(,[0-9]{{1,2}})?')
            THEN replace(amount, ',', '.')::DECIMAL(18,2) END AS revenue
FROM (SELECT *, {trim_whitespace("order_date")} AS day, {trim_whitespace("revenue")} AS amount FROM order_lines)
"""

_PURCHASES = f"SELECT * FROM ({TYPED_LINES}) WHERE order_id <> 7001094580"

GEOCODED_OUTLETS = f"""
SELECT outlets.*, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude
FROM outlets LEFT JOIN (VALUES
    ('São Paulo', -23.6824124, -46.5952992),
    ('Campinas', -22.8948207, -47.1958509),
    ('Rio de Janeiro', -22.913158, -43.7756581)
) cities(name, latitude, longitude) ON name = {trim_whitespace("city")}
"""

ORDER_SIZES = f"""
SELECT order_id, count(*) AS line_count, count(DISTINCT product_id) AS item_count
FROM ({TYPED_LINES}) GROUP BY order_id
"""

MONTHLY_REVENUE = f"""
SELECT date_trunc('month', order_date)::DATE AS month, sum(revenue)::DECIMAL(28,2) AS revenue
FROM ({TYPED_LINES}) GROUP BY 1
"""

TARGET_TRACKING = f"""
WITH months AS (
    SELECT user_id, date_trunc('month', order_date)::DATE AS month, sum(revenue) AS amount
    FROM ({_PURCHASES}) GROUP BY ALL
), sums AS (
    SELECT user_id, month, amount, monthly_revenue_target AS target,
           sum(amount) OVER outlet AS overall, count(amount) OVER outlet AS overall_months,
           sum(amount) OVER so_far AS running, count(amount) OVER so_far AS running_months,
           sum(monthly_revenue_target) OVER so_far AS targets
    FROM months LEFT JOIN outlets USING (user_id)
    WINDOW outlet AS (PARTITION BY user_id), so_far AS (PARTITION BY user_id ORDER BY month NULLS FIRST)
)
SELECT user_id, month, amount::DECIMAL(28,2) AS revenue, target AS monthly_target,
       12 * target AS yearly_target,
       {from_cents(nearest("overall * 100", "overall_months"))} AS avg_revenue,
       {from_cents(nearest("running * 100", "running_months"))} AS running_avg,
       running::DECIMAL(28,2) AS running_revenue, targets::BIGINT AS running_target
FROM sums
"""


def _rules(items_sql: str, column_prefix: str) -> str:
    return f"""
    WITH items AS (SELECT DISTINCT * FROM ({items_sql})),
    pairs AS (
        SELECT l.item AS a, coalesce(r.item, l.item) AS b, count(*) AS order_count
        FROM items l LEFT JOIN items r ON l.order_id = r.order_id AND l.item <> r.item
        GROUP BY ALL
    ), totals AS (
        SELECT *, sum(order_count) OVER (PARTITION BY a)::BIGINT AS total_a,
               sum(order_count) OVER (PARTITION BY b)::BIGINT AS total_b,
               sum(order_count) OVER ()::BIGINT AS total
        FROM pairs
    ), ratios AS (
        SELECT *, {nearest("10000 * order_count", "total_a")} AS given_a,
               {nearest("10000 * total_b", "total")} AS overall_b
        FROM totals
    )
    SELECT a AS {column_prefix}_a, b AS {column_prefix}_b, order_count, total_a, total_b, total,
           {nearest("10000 * order_count", "total")} / 1e4 AS support,
           given_a / 1e4 AS confidence, overall_b / 1e4 AS denominator_lift,
           {nearest("10000 * given_a", "overall_b")} / 1e4 AS lift,
           order_count::DOUBLE * total / total_a / total_b AS exact_lift
    FROM ratios WHERE a <> b
    """


ITEM_AFFINITY = _rules(
    "SELECT order_id, product_id AS item FROM order_lines", "product"
)

_ORDER_CATEGORIES = "SELECT order_id, category AS item FROM order_lines LEFT JOIN products USING (product_id)"
CATEGORY_AFFINITY = (
    f"SELECT * EXCLUDE (exact_lift) FROM ({_rules(_ORDER_CATEGORIES, 'category')})"
)

ITEM_ROLES = f"""
WITH items AS (
    SELECT order_id, product_id, sum(revenue) * 100 AS cents,
           sum(sum(revenue)) OVER (PARTITION BY order_id) * 100 AS order_cents
    FROM ({_PURCHASES}) GROUP BY order_id, product_id
), shares AS (
    SELECT product_id, {nearest("1000 * cents", "order_cents")} AS share,
           (SELECT count(DISTINCT order_id) FROM items) AS orders
    FROM items WHERE product_id IS NOT NULL
), measures AS (
    SELECT product_id, {nearest("10000 * count(*)", "max(orders)")}::BIGINT AS f,
           {nearest("10 * sum(share)", "count(share)")}::BIGINT AS s
    FROM shares GROUP BY product_id
), compared AS (
    SELECT *, round(median(f) OVER ()) AS mid_f, round(median(s) OVER ()) AS mid_s FROM measures
)
SELECT product_id, category, f / 1e4 AS frequency, s / 1e4 AS share_of_wallet,
       mid_f / 1e4 AS median_frequency, mid_s / 1e4 AS median_share,
       ['COMPLEMENTARY', 'VALUE DRIVER', 'TRAFFIC DRIVER', 'DESTINATION']
           [1 + 2 * (f >= mid_f)::INT + (s >= mid_s)::INT] AS role
FROM compared LEFT JOIN products USING (product_id)
"""

PRODUCT_COMPONENTS = """
WITH RECURSIVE items AS (SELECT DISTINCT order_id, product_id FROM order_lines),
links AS (
    SELECT min_orders, a, b
    FROM (SELECT l.product_id AS a, r.product_id AS b, count(*) AS shared
          FROM items l JOIN items r ON l.order_id = r.order_id AND l.product_id <> r.product_id GROUP BY ALL)
    JOIN (VALUES (1), (10)) strengths(min_orders) ON shared >= min_orders
), reached(min_orders, product_id, origin) AS (
    SELECT min_orders, a, a FROM links GROUP BY min_orders, a HAVING a < min(b)
    UNION
    SELECT links.min_orders, b, origin
    FROM reached JOIN links ON links.min_orders = reached.min_orders AND a = product_id
)
SELECT min_orders, product_id, min(origin) AS component,
       count(*) OVER (PARTITION BY min_orders, min(origin)) AS component_size
FROM reached GROUP BY min_orders, product_id
"""

SCALED_EDGES = f"""
WITH edges AS (
    SELECT product_a, product_b, exact_lift AS weight FROM ({ITEM_AFFINITY}) WHERE product_a < product_b
), codes AS (
    SELECT id, row_number() OVER (ORDER BY id) - 1 AS code
    FROM (SELECT product_a AS id FROM edges UNION SELECT product_b FROM edges)
), clipped AS (
    SELECT *, least(greatest(weight, (SELECT quantile_cont(weight, 0.1) FROM edges)),
                    (SELECT quantile_cont(weight, 0.9) FROM edges)) AS c
    FROM edges
)
SELECT product_a, product_b, a.code AS code_a, b.code AS code_b, weight, 1 / weight AS inverse_weight,
       (c - min(c) OVER ()) / (max(c) OVER () - min(c) OVER () + 1e-9) AS scaled, 3 * ln(1 + weight) AS width
FROM clipped JOIN codes a ON a.id = product_a JOIN codes b ON b.id = product_b
"""
