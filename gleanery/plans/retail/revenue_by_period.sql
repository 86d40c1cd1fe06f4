-- Revenue per period, newest first. Lines without a date form one period of their own.
SELECT trunc(order_date, :period) AS month, sum(revenue) AS revenue
FROM {fact_orders}
GROUP BY 1
ORDER BY 1 DESC
