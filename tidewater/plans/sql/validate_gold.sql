-- needs: dim_customer, dim_product, dim_exchange_rate, fact_costs, fact_sales, silver_sales, price_discrepancies
-- Gold checks: unique keys, missing rates, revenue reconciled with silver, orphans and price discrepancies.
WITH counts AS (
    SELECT 'dim_customer' AS table_name, 'duplicate_id' AS "check",
        (SELECT count(*) FROM (SELECT id FROM dim_customer WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS v
    UNION ALL SELECT 'dim_product', 'duplicate_id',
        (SELECT count(*) FROM (SELECT id FROM dim_product WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'dim_product', 'unknown_category',
        (SELECT count(*) FROM dim_product WHERE category IN ('Unknown', 'Review Needed'))
    UNION ALL SELECT 'dim_exchange_rate', 'null_rate', (SELECT count(*) FROM dim_exchange_rate WHERE usd_to_brl IS NULL)
    UNION ALL SELECT 'fact_costs', 'duplicate_id',
        (SELECT count(*) FROM (SELECT id FROM fact_costs WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'fact_sales', 'duplicate_id',
        (SELECT count(*) FROM (SELECT id FROM fact_sales WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'fact_sales', 'revenue_mismatch',
        CASE WHEN (SELECT sum(total_amount) FROM fact_sales) IS DISTINCT FROM (SELECT sum(total) FROM silver_sales)
             THEN 1 ELSE 0 END
    UNION ALL SELECT 'fact_sales', 'orphan_client',
        (SELECT count(*) FROM fact_sales f WHERE client_id IS NULL
            OR NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.id = f.client_id))
    UNION ALL SELECT 'fact_sales', 'orphan_product',
        (SELECT count(*) FROM fact_sales f WHERE product_id IS NULL
            OR NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.id = f.product_id))
    UNION ALL SELECT 'fact_sales', 'price_discrepancy', (SELECT count(*) FROM price_discrepancies)
)
SELECT table_name, "check", CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM counts
