-- needs: _non_empty_sales
-- Rows loaded per bronze table: empty sales lines dropped, one cost row per history entry.
SELECT 'customers_raw' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM crm_customers
UNION ALL SELECT 'products_raw', count(*) FROM products_raw
UNION ALL SELECT 'sales_raw', count(*) FROM _non_empty_sales
UNION ALL SELECT 'costs_raw', count(*) FROM (SELECT unnest(historic_data) FROM import_costs)
UNION ALL SELECT 'exchange_rate', count(*) FROM usd_brl_quotes
