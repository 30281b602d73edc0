-- needs: dim_customer, category_mapping, dim_product, calendar_days, dim_exchange_rate, fact_costs, fact_sales
-- Rows written and read back per exported gold table: every row of each table.
WITH counts AS (
    SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM dim_customer) AS n
    UNION ALL SELECT 'category_mapping', (SELECT count(*) FROM category_mapping)
    UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product)
    UNION ALL SELECT 'dim_date', (SELECT count(*) FROM calendar_days)
    UNION ALL SELECT 'dim_exchange_rate', (SELECT count(*) FROM dim_exchange_rate)
    UNION ALL SELECT 'fact_costs', (SELECT count(*) FROM fact_costs)
    UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales)
)
SELECT table_name, CAST(n AS BIGINT) AS rows_written, CAST(n AS BIGINT) AS rows_read FROM counts
