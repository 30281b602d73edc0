-- needs: transaction_profit, dim_customer
-- Per customer (unknown ones kept): transactions, units, revenue and net loss.
WITH a AS (
    SELECT client_id, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units,
           CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue, CAST(-sum(profit) AS DECIMAL(28,2)) AS net_loss
    FROM transaction_profit WHERE client_id IS NOT NULL GROUP BY client_id
), names AS (SELECT id AS client_id, min(name) AS name FROM dim_customer GROUP BY id)
SELECT a.client_id, n.name, a.transactions, a.units, a.revenue, a.net_loss
FROM a LEFT JOIN names n USING (client_id)
