SELECT customer_segment, count(*) AS customers,
       count(*) FILTER (WHERE total_order > 1) AS repeat_buyers,
       count(*) FILTER (WHERE recency > 12) AS lapsed_customers
FROM report_customers
WHERE customer_id IS NOT NULL
GROUP BY 1
