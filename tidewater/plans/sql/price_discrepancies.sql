-- needs: fact_sales, dim_product
-- Sales whose total differs from quantity x list price by more than one real; of several list prices the lowest counts.
SELECT s.id, s.product_id, s.quantity, s.total_amount, p.sale_price,
       CAST(s.quantity * p.sale_price AS DECIMAL(21,2)) AS expected,
       CAST(s.total_amount - s.quantity * p.sale_price AS DECIMAL(22,2)) AS difference
FROM fact_sales s
JOIN (SELECT id, min(sale_price) AS sale_price FROM dim_product GROUP BY id) p ON p.id = s.product_id
WHERE abs(s.total_amount - s.quantity * p.sale_price) > 1.00
