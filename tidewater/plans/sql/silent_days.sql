-- needs: _daily_revenue
-- Days of the period without any sale.
SELECT date, day_of_week, day_name FROM _daily_revenue WHERE NOT has_sales
