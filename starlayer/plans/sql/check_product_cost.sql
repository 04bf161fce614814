SELECT prd_id, prd_key, prd_cost FROM silver_products WHERE prd_cost IS NULL OR prd_cost < 0
