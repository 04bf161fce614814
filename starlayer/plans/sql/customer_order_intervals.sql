WITH days AS (
  SELECT DISTINCT customer_key, order_date FROM fact_sales
  WHERE order_date IS NOT NULL AND customer_key IS NOT NULL
), gaps AS (
  SELECT customer_key, order_date,
         order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap
  FROM days
)
SELECT customer_key, count(*) AS order_days,
       CAST(max(order_date) - min(order_date) AS DOUBLE) / (count(*) - 1) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps GROUP BY 1 HAVING count(*) >= 2
