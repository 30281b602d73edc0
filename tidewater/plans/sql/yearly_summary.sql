-- needs: daily_summary
-- Revenue and profit per year and overall, with per-day averages.
SELECT CAST(year(date) AS VARCHAR) AS year, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(profit) AS DECIMAL(28,2)) AS profit, count(*) AS days,
       CAST(sum(revenue) AS DOUBLE) / count(*) AS avg_daily_revenue,
       CAST(sum(profit) AS DOUBLE) / count(*) AS avg_daily_profit
FROM daily_summary GROUP BY year(date)
UNION ALL
SELECT 'Total', CAST(sum(revenue) AS DECIMAL(20,2)), CAST(sum(profit) AS DECIMAL(28,2)), count(*),
       CAST(sum(revenue) AS DOUBLE) / count(*), CAST(sum(profit) AS DOUBLE) / count(*)
FROM daily_summary
