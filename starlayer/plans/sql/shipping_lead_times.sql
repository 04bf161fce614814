SELECT CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS lines,
       avg(CAST(shipping_date - order_date AS DOUBLE)) AS avg_ship_days,
       CAST(max(shipping_date - order_date) AS INTEGER) AS max_ship_days,
       count(*) FILTER (WHERE due_date IS NOT NULL AND due_date < shipping_date) AS late_lines,
       count(*) FILTER (WHERE shipping_date < order_date) AS early_lines
FROM fact_sales WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL
GROUP BY 1
