-- needs: fact_sales, dim_customer
-- The 20 reference cities with the highest revenue.
WITH c AS (
    SELECT d.reference_city, count(*) AS sales, CAST(sum(s.total_amount) AS DECIMAL(20,2)) AS revenue
    FROM fact_sales s JOIN dim_customer d ON d.id = s.client_id
    WHERE d.reference_city IS NOT NULL GROUP BY d.reference_city
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, reference_city) AS INTEGER) AS rank,
       reference_city, sales, revenue
FROM c ORDER BY revenue DESC NULLS LAST, reference_city LIMIT 20
