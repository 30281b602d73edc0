-- needs: transaction_profit, _period_days
-- Per calendar day: revenue, profit, orders, ticket, margin and cost.
WITH d AS (
    SELECT sale_date AS date, sum(total_amount) AS revenue, sum(profit) AS profit, count(*) AS orders
    FROM transaction_profit WHERE sale_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' GROUP BY sale_date
), f AS (
    SELECT c.date, CAST(coalesce(d.revenue, 0) AS DECIMAL(20,2)) AS revenue,
           CAST(coalesce(d.profit, 0) AS DECIMAL(28,2)) AS profit, coalesce(d.orders, 0) AS orders
    FROM _period_days c LEFT JOIN d USING (date)
)
SELECT date, revenue, profit, orders,
       CASE WHEN orders = 0 THEN 0.0 ELSE CAST(revenue AS DOUBLE) / orders END AS ticket,
       CASE WHEN revenue = 0 THEN 0.0 ELSE CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin,
       CAST(revenue - profit AS DECIMAL(29,2)) AS cost
FROM f
