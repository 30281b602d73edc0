-- needs: _non_empty_sales
-- Bronze checks: keys present and unique, sales referring to known customers and products.
WITH s AS (
    SELECT NULLIF(trim(id), '') AS id, NULLIF(trim(id_client), '') AS id_client,
           NULLIF(trim(id_product), '') AS id_product
    FROM _non_empty_sales
), c AS (
    SELECT NULLIF(trim(CAST(code AS VARCHAR)), '') AS code FROM crm_customers
), p AS (
    SELECT NULLIF(trim(code), '') AS code FROM products_raw
), counts AS (
    SELECT 'sales_raw' AS table_name, 'null_id' AS "check", (SELECT count(*) FROM s WHERE id IS NULL) AS v
    UNION ALL SELECT 'sales_raw', 'duplicate_id',
        (SELECT count(*) FROM (SELECT id FROM s WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'sales_raw', 'orphan_client',
        (SELECT count(*) FROM s WHERE id_client IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM c WHERE c.code = s.id_client))
    UNION ALL SELECT 'sales_raw', 'orphan_product',
        (SELECT count(*) FROM s WHERE id_product IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM p WHERE p.code = s.id_product))
    UNION ALL SELECT 'customers_raw', 'null_code', (SELECT count(*) FROM c WHERE code IS NULL)
    UNION ALL SELECT 'customers_raw', 'duplicate_code',
        (SELECT count(*) FROM (SELECT code FROM c WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1))
    UNION ALL SELECT 'products_raw', 'null_code', (SELECT count(*) FROM p WHERE code IS NULL)
    UNION ALL SELECT 'products_raw', 'duplicate_code',
        (SELECT count(*) FROM (SELECT code FROM p WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1))
)
SELECT table_name, "check", CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM counts
