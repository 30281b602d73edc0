-- needs: silver_sales
-- Gold sales fact: silver sales under their gold column names.
SELECT id, id_client AS client_id, id_product AS product_id, sale_date, qtd AS quantity, total AS total_amount
FROM silver_sales
