-- needs: _daily_revenue
-- Observed-day mean minus calendar mean per weekday.
SELECT day_of_week, day_name,
       round(avg(revenue) FILTER (WHERE has_sales) - avg(revenue), 2) AS bias
FROM _daily_revenue GROUP BY day_of_week, day_name
