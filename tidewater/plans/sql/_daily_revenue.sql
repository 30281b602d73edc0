-- needs: fact_sales, _period_days
-- Revenue of every day of the period (0 when silent) and whether it had sales.
WITH d AS (
    SELECT sale_date AS date, sum(total_amount) AS revenue, count(*) AS n
    FROM fact_sales WHERE sale_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' GROUP BY sale_date
)
SELECT c.date, coalesce(d.revenue, 0) AS revenue, d.n IS NOT NULL AS has_sales,
       CAST(dayofweek(c.date) AS INTEGER) AS day_of_week,
       ['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira',
        'Sexta-feira', 'Sábado'][dayofweek(c.date) + 1] AS day_name
FROM _period_days c LEFT JOIN d USING (date)
