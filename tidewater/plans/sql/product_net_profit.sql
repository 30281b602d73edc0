-- needs: transaction_profit
-- Per product: revenue, net profit, sale count, margin and margin %.
WITH p AS (
    SELECT product_id, sum(total_amount) AS revenue, sum(profit) AS net_profit, count(*) AS sale_count
    FROM transaction_profit WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT product_id, CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(net_profit AS DECIMAL(28,2)) AS net_profit,
       sale_count,
       CASE WHEN revenue <> 0 THEN CAST(net_profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin,
       CASE WHEN revenue <> 0 THEN round(CAST(net_profit AS DOUBLE) / CAST(revenue AS DOUBLE) * 100, 2) END AS margin_pct
FROM p
