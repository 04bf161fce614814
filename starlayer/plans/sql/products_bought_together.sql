WITH baskets AS (
  SELECT DISTINCT f.order_number, p.product_number
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_number IS NOT NULL),
held AS (SELECT product_number, count(*) AS orders FROM baskets GROUP BY 1)
SELECT a.product_number, b.product_number AS other_number, count(*) AS orders_together,
       any_value(x.orders) AS product_orders, any_value(y.orders) AS other_orders,
       count(*) * CAST((SELECT count(DISTINCT order_number) FROM baskets) AS DOUBLE)
         / (any_value(x.orders) * any_value(y.orders)) AS lift
FROM baskets a
JOIN baskets b ON a.order_number = b.order_number AND a.product_number < b.product_number
JOIN held x ON a.product_number = x.product_number
JOIN held y ON b.product_number = y.product_number
GROUP BY 1, 2
