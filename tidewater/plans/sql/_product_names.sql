-- needs: dim_product
-- One name per product id.
SELECT id AS product_id, min(name) AS name FROM dim_product WHERE id IS NOT NULL GROUP BY id
