-- needs: fact_sales, dim_customer, dim_product
-- Client and product keys used by sales that no dimension knows.
SELECT 'client' AS kind, client_id AS key_value, count(*) AS sales FROM fact_sales
WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM dim_customer WHERE id IS NOT NULL) GROUP BY client_id
UNION ALL
SELECT 'product', product_id, count(*) FROM fact_sales
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM dim_product WHERE id IS NOT NULL) GROUP BY product_id
