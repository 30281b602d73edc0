-- needs: daily_rolling_means, dim_exchange_rate
-- The 30-day mean margin beside each day's rate.
SELECT m.date, m.margin_ma30, r.usd_to_brl
FROM daily_rolling_means m LEFT JOIN dim_exchange_rate r USING (date)
