-- needs: customer_metrics, dim_customer
-- The ten customers with the highest rounded ticket among those buying three or more categories.
WITH m AS (
    SELECT *, round(CAST(revenue AS DECIMAL(38,10)) / transactions, 2) AS rticket
    FROM customer_metrics WHERE categories >= 3
), names AS (SELECT id AS client_id, min(name) AS name FROM dim_customer GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY m.rticket DESC, m.client_id) AS INTEGER) AS rank,
       m.client_id, n.name, CAST(m.rticket AS DOUBLE) AS ticket, m.revenue, m.transactions, m.categories
FROM m LEFT JOIN names n USING (client_id)
ORDER BY m.rticket DESC, m.client_id
LIMIT 10
