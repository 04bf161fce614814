SELECT CASE WHEN total_spend >= 5000 AND lifespan > 12 THEN 'VIP'
            WHEN total_spend <= 5000 AND lifespan > 12 THEN 'Regular'
            ELSE 'New Customer' END AS customer_segment,
       count(customer_key) AS total_customer
FROM (
  SELECT customer_key, sum(sales_amount) AS total_spend,
         date_diff('month', min(order_date), max(order_date)) AS lifespan
  FROM fact_sales
  GROUP BY 1)
GROUP BY 1
