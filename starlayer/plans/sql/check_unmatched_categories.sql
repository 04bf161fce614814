SELECT p.prd_id, p.prd_key, p.cat_id FROM silver_products p
WHERE p.prd_end_dt IS NULL
  AND NOT EXISTS (SELECT 1 FROM silver_categories c WHERE upper(rtrim(c.id, ' ')) = upper(rtrim(p.cat_id, ' ')))
