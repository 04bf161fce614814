WITH months AS (
  SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS order_month
  FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL
), cohorts AS (
  SELECT customer_key, min(order_month) AS cohort_month FROM months GROUP BY 1
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1
)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.order_month) AS INTEGER) AS month_offset,
       s.cohort_size, count(*) AS active_customers, 100.0 * count(*) / s.cohort_size AS retention_pct
FROM months m JOIN cohorts c USING (customer_key) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, month_offset, s.cohort_size
