-- needs: fact_sales, dim_product
-- Which customer ever bought which catalogued product.
SELECT DISTINCT client_id, product_id, 1 AS bought FROM fact_sales
WHERE client_id IS NOT NULL AND product_id IN (SELECT id FROM dim_product WHERE id IS NOT NULL)
