-- Per column of the sales file: type, non-NULL, NULL and distinct counts.
SELECT 'id' AS column_name, 'string' AS data_type, count(id) AS non_null, count(*) - count(id) AS nulls, count(DISTINCT id) AS distinct_values FROM sales_raw
UNION ALL SELECT 'id_client', 'string', count(id_client), count(*) - count(id_client), count(DISTINCT id_client) FROM sales_raw
UNION ALL SELECT 'id_product', 'string', count(id_product), count(*) - count(id_product), count(DISTINCT id_product) FROM sales_raw
UNION ALL SELECT 'qtd', 'string', count(qtd), count(*) - count(qtd), count(DISTINCT qtd) FROM sales_raw
UNION ALL SELECT 'total', 'string', count(total), count(*) - count(total), count(DISTINCT total) FROM sales_raw
UNION ALL SELECT 'sale_date', 'string', count(sale_date), count(*) - count(sale_date), count(DISTINCT sale_date) FROM sales_raw
UNION ALL SELECT 'ingested_at', 'timestamp', count(ingested_at), count(*) - count(ingested_at), count(DISTINCT ingested_at) FROM sales_raw
