-- needs: fact_sales, dim_customer
-- Per customer, first and last sale, mean days between purchase days, and days since the last one.
WITH days AS (SELECT DISTINCT client_id, sale_date FROM fact_sales
              WHERE client_id IS NOT NULL AND sale_date <= DATE '2024-12-31'),
gaps AS (SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY client_id ORDER BY sale_date) AS gap FROM days)
SELECT client_id, (SELECT min(name) FROM dim_customer c WHERE c.id = client_id) AS name,
       min(sale_date) AS first_sale, max(sale_date) AS last_sale, count(*) AS purchase_days,
       avg(gap) AS avg_days_between, DATE '2024-12-31' - max(sale_date) AS days_since_last
FROM gaps GROUP BY client_id
