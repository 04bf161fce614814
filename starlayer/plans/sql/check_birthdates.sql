SELECT DISTINCT bdate FROM silver_demographics
WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2025-07-01'
