-- needs: _daily_revenue
-- Mean daily revenue per weekday over the days that had sales.
SELECT day_of_week, day_name, count(*) AS days, round(avg(revenue), 2) AS avg_revenue
FROM _daily_revenue WHERE has_sales GROUP BY day_of_week, day_name
