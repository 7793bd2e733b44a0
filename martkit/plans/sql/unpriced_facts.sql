-- Fact rows no price version covers, with the cause.
WITH k AS (SELECT product_code, CASE WHEN regexp_full_match(valid_from, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(CAST(valid_from AS DECIMAL(38,2)) * 100 AS INTEGER) END AS from_key, CASE WHEN regexp_full_match(valid_to, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(CAST(valid_to AS DECIMAL(38,2)) * 100 AS INTEGER) END AS to_key FROM price_history)
SELECT f.*, CASE WHEN f.product_code IS NULL THEN 'no_product'
                 WHEN f.product_code NOT IN (SELECT product_code FROM price_history WHERE product_code IS NOT NULL)
                 THEN 'unknown_product' ELSE 'no_period' END AS reason
FROM sales_facts f
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.product_code = f.product_code
                  AND f.year * 100 + f.month BETWEEN k.from_key AND k.to_key)
