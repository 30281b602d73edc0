-- needs: product_net_profit
-- The 20 products with the lowest margin.
SELECT CAST(row_number() OVER (ORDER BY margin, product_id) AS INTEGER) AS rank,
       product_id, revenue, net_profit, margin
FROM product_net_profit WHERE margin IS NOT NULL
ORDER BY margin, product_id
LIMIT 20
