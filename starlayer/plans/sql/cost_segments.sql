SELECT CASE WHEN cost < 100 THEN 'Below 100' WHEN cost BETWEEN 100 AND 500 THEN '100 - 500'
            WHEN cost <= 1000 THEN '500 - 1000' ELSE 'Above 1000' END AS segment,
       count(product_key) AS total_product
FROM dim_products
GROUP BY 1
