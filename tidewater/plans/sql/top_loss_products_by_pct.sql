-- needs: product_net_profit, _product_names
-- The 50 loss-making products with the most negative margin.
SELECT CAST(row_number() OVER (ORDER BY n.margin, n.product_id) AS INTEGER) AS rank,
       n.product_id, pn.name, n.revenue, CAST(-n.net_profit AS DECIMAL(28,2)) AS net_loss, n.margin_pct
FROM product_net_profit n LEFT JOIN _product_names pn USING (product_id)
WHERE n.net_profit < 0 AND n.margin IS NOT NULL
ORDER BY n.margin, n.product_id
LIMIT 50
