-- needs: silver_products, dim_product
-- Distinct category values in the raw, silver and gold catalogue.
SELECT (SELECT count(DISTINCT actual_category) FROM products_raw) AS raw_distinct,
       (SELECT count(DISTINCT actual_category) FROM silver_products) AS silver_distinct,
       (SELECT count(DISTINCT category) FROM dim_product) AS gold_distinct
