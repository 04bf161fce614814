SELECT * FROM dim_products
