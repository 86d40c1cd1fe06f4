"""DuckDB SQL reference queries for the cohort jobs."""

COHORT_RATES = """
SELECT c_mktsegment, count(*) AS cohort_orders, count(*) FILTER (urgent) AS outcome_orders,
       100 * outcome_orders / cohort_orders AS order_percent, count(DISTINCT c_custkey) AS cohort_customers,
       count(DISTINCT c_custkey) FILTER (urgent) AS outcome_customers,
       100 * outcome_customers / cohort_customers AS customer_percent
FROM (SELECT *, o_orderpriority = '1-URGENT' AS urgent FROM orders) JOIN customer ON o_custkey = c_custkey
WHERE isfinite(c_acctbal) AND c_acctbal >= 5000
GROUP BY c_mktsegment
"""

PER_CAPITA_RANKING = """
WITH places AS (
    SELECT n_nationkey, n_name, count(l_orderkey) AS event_count, count(DISTINCT c_custkey) AS population,
           100 * event_count / population AS per_hundred
    FROM nation JOIN customer ON c_nationkey = n_nationkey
    LEFT JOIN orders ON o_custkey = c_custkey
    LEFT JOIN lineitem ON l_orderkey = o_orderkey AND l_returnflag = 'R'
    GROUP BY n_nationkey, n_name
)
SELECT row_number() OVER (ORDER BY per_hundred DESC, n_nationkey)::INT AS rank, * FROM places
QUALIFY rank <= 10
"""

T_STATISTICS = """
SELECT measure, count(*) FILTER (a) AS n_a, count(*) FILTER (NOT a) AS n_b,
       favg(x) FILTER (a) AS mean_a, favg(x) FILTER (NOT a) AS mean_b,
       (mean_a - mean_b) / sqrt(sum(deviation ** 2) / (n_a + n_b - 2) * (1 / n_a + 1 / n_b)) AS t,
       n_a + n_b - 2 AS degrees
FROM (SELECT measure, x, l_returnflag = 'R' AS a, x - avg(x) OVER (PARTITION BY measure, a) AS deviation
      FROM (UNPIVOT lineitem ON l_quantity, l_extendedprice, l_discount, l_tax INTO NAME measure VALUE x)
      WHERE isfinite(x) AND l_returnflag IS NOT NULL)
GROUP BY measure
"""

CUMULATIVE_GAP = """
WITH days AS (
    SELECT o_orderdate::DATE AS day,
           (sum(o_totalprice::DECIMAL(18,2)) FILTER (o_orderpriority = '1-URGENT'))::DECIMAL(28,2) AS urgent,
           (sum(o_totalprice::DECIMAL(18,2)) FILTER (o_orderpriority = '5-LOW'))::DECIMAL(28,2) AS low
    FROM orders WHERE o_orderdate IS NOT NULL AND isfinite(o_totalprice) GROUP BY 1
), totals AS (
    SELECT *, (sum(urgent) OVER (ORDER BY day))::DECIMAL(28,2) AS urgent_total,
           (sum(low) OVER (ORDER BY day))::DECIMAL(28,2) AS low_total
    FROM days
)
SELECT *, (urgent_total - low_total)::DECIMAL(28,2) AS gap, if(gap > 0, '1-URGENT', '5-LOW') AS leader
FROM totals WHERE urgent IS NOT NULL AND low IS NOT NULL AND abs(gap) > 1000
"""

EXTREME_GROUPS = """
SELECT o_orderpriority, first(bucket ORDER BY mean DESC, bucket) AS high_bucket, max(mean) AS high_mean,
       first(bucket ORDER BY mean, bucket) AS low_bucket, min(mean) AS low_mean,
       high_mean - low_mean AS difference, high_mean / nullif(low_mean, 0) - 1 AS excess
FROM (SELECT o_orderpriority, floor((l_shipdate::DATE - o_orderdate::DATE) / 365)::INT AS bucket,
             avg(l_extendedprice) AS mean
      FROM lineitem JOIN orders ON l_orderkey = o_orderkey
      WHERE isfinite(l_extendedprice) AND bucket IS NOT NULL GROUP BY ALL)
GROUP BY o_orderpriority
"""
