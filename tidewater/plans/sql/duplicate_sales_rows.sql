-- Groups of identical sales lines with their extra copies.
SELECT id, id_client, id_product, qtd, total, sale_date, ingested_at, count(*) - 1 AS copies
FROM sales_raw GROUP BY ALL HAVING count(*) > 1
