-- needs: fact_sales
-- Every customer ranked by sales, then revenue, then id.
WITH c AS (
    SELECT client_id, count(*) AS sales, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
    FROM fact_sales WHERE client_id IS NOT NULL GROUP BY client_id
)
SELECT row_number() OVER (ORDER BY sales DESC, revenue DESC NULLS LAST, client_id) AS rank, client_id, sales, revenue
FROM c
