-- needs: transaction_profit
-- Per customer: revenue, profit, losing sales, transactions, margin and class.
WITH c AS (
    SELECT client_id, sum(total_amount) AS revenue, sum(profit) AS profit,
           count(*) FILTER (WHERE profit < 0) AS loss_count, count(*) AS transactions
    FROM transaction_profit WHERE client_id IS NOT NULL GROUP BY client_id
)
SELECT client_id, CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(profit AS DECIMAL(28,2)) AS profit,
       loss_count, transactions,
       CASE WHEN revenue <> 0 THEN CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin,
       CASE WHEN profit > 0 THEN 'Lucrativo' WHEN profit < 0 THEN 'Prejuízo' WHEN profit = 0 THEN 'Break-even' END AS profit_class
FROM c
