-- needs: _daily_revenue
-- Mean daily revenue per weekday, silent days counting as zero.
SELECT day_of_week, day_name, count(*) AS days, round(avg(revenue), 2) AS avg_revenue
FROM _daily_revenue GROUP BY day_of_week, day_name
