-- needs: fact_sales, dim_customer
-- Sale count and revenue per customer state.
SELECT d.state, count(*) AS sales, CAST(sum(s.total_amount) AS DECIMAL(20,2)) AS revenue
FROM fact_sales s JOIN dim_customer d ON d.id = s.client_id
GROUP BY d.state
