-- needs: _known_sales, loyal_customers, dim_product
-- Units and sales per category bought by the loyal customers.
SELECT p.category, CAST(sum(s.quantity) AS BIGINT) AS units, count(*) AS sales
FROM _known_sales s
JOIN (SELECT DISTINCT id, category FROM dim_product) p ON p.id = s.product_id
WHERE s.client_id IN (SELECT client_id FROM loyal_customers)
GROUP BY p.category
