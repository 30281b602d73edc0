-- needs: fact_sales, dim_customer, dim_product
-- Sales of catalogued products by known customers.
SELECT * FROM fact_sales
WHERE client_id IN (SELECT id FROM dim_customer WHERE id IS NOT NULL)
  AND product_id IN (SELECT id FROM dim_product WHERE id IS NOT NULL)
