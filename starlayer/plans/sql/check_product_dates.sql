SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM silver_products WHERE prd_end_dt < prd_start_dt
