WITH lines AS (SELECT *, year(order_date) AS y FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
years AS (SELECT y, lag(y) OVER (ORDER BY y) AS before FROM (SELECT DISTINCT y FROM lines)),
states AS (
  SELECT years.y, years.before, customer_key,
         CASE WHEN sum(sales_amount) >= 5000 AND date_diff('month', min(order_date), max(order_date)) > 12 THEN 'VIP'
              WHEN sum(sales_amount) <= 5000 AND date_diff('month', min(order_date), max(order_date)) > 12 THEN 'Regular'
              ELSE 'New Customer' END AS segment
  FROM years JOIN lines ON lines.y <= years.y GROUP BY ALL)
SELECT CAST(s.y AS INTEGER) AS order_year, p.segment AS from_segment, s.segment AS to_segment, count(*) AS customers
FROM states s LEFT JOIN states p ON p.customer_key = s.customer_key AND p.y = s.before
GROUP BY 1, 2, 3
