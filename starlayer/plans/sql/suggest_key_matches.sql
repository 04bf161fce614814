WITH keys AS (
  SELECT 'demographics' AS link, 1 AS side, cst_key AS k FROM silver_customers
  UNION ALL SELECT 'demographics', 2, cid FROM silver_demographics
  UNION ALL SELECT 'locations', 1, cst_key FROM silver_customers
  UNION ALL SELECT 'locations', 2, loc_cid FROM silver_locations
  UNION ALL SELECT 'categories', 1, cat_id FROM silver_products WHERE prd_end_dt IS NULL
  UNION ALL SELECT 'categories', 2, id FROM silver_categories),
open AS (
  SELECT link, upper(rtrim(k, ' ')) AS k, min(side) AS side FROM keys WHERE k IS NOT NULL
  GROUP BY 1, 2 HAVING count(DISTINCT side) = 1),
pairs AS (
  SELECT a.link, a.k AS source_key, b.k AS target_key, CAST(levenshtein(ltrim(a.k, ' '), ltrim(b.k, ' ')) AS INTEGER) AS distance
  FROM open a JOIN open b ON a.link = b.link AND a.side = 1 AND b.side = 2)
SELECT * FROM pairs WHERE distance <= 2
QUALIFY distance = min(distance) OVER (PARTITION BY link, source_key) AND distance = min(distance) OVER (PARTITION BY link, target_key)
