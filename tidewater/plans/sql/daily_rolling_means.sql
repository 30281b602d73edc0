-- needs: daily_summary
-- Trailing 7- and 30-day means, NULL until the window is full.
SELECT date,
  CASE WHEN count(*) OVER w7 = 7 THEN avg(CAST(revenue AS DOUBLE)) OVER w7 END AS revenue_ma7,
  CASE WHEN count(*) OVER w30 = 30 THEN avg(CAST(revenue AS DOUBLE)) OVER w30 END AS revenue_ma30,
  CASE WHEN count(*) OVER w7 = 7 THEN avg(CAST(profit AS DOUBLE)) OVER w7 END AS profit_ma7,
  CASE WHEN count(*) OVER w30 = 30 THEN avg(CAST(profit AS DOUBLE)) OVER w30 END AS profit_ma30,
  CASE WHEN count(*) OVER w7 = 7 THEN avg(margin) OVER w7 END AS margin_ma7,
  CASE WHEN count(*) OVER w30 = 30 THEN avg(margin) OVER w30 END AS margin_ma30,
  CASE WHEN count(*) OVER w30 = 30 THEN avg(CAST(cost AS DOUBLE)) OVER w30 END AS cost_ma30
FROM daily_summary
WINDOW w7 AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
