-- needs: calendar_days, silver_exchange_rate
-- A rate for every calendar day, the last earlier quote on days without one.
SELECT c.date,
       last_value(r.usd_to_brl IGNORE NULLS) OVER (ORDER BY c.date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS usd_to_brl
FROM calendar_days c LEFT JOIN silver_exchange_rate r ON r.date = c.date
