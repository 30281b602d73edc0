-- needs: transaction_profit, product_net_profit
-- Counts and shares of losing sales and losing products.
SELECT 'transaction' AS level, count(profit) AS total, count(*) FILTER (WHERE profit < 0) AS losing,
       CASE WHEN count(profit) > 0 THEN (count(*) FILTER (WHERE profit < 0)) / count(profit) END AS share
FROM transaction_profit
UNION ALL
SELECT 'product', count(net_profit), count(*) FILTER (WHERE net_profit < 0),
       CASE WHEN count(net_profit) > 0 THEN (count(*) FILTER (WHERE net_profit < 0)) / count(net_profit) END
FROM product_net_profit
