-- needs: dim_customer
-- Customers per state, city and reference city.
SELECT 'state' AS level, state AS value, count(*) AS customers FROM dim_customer GROUP BY state
UNION ALL SELECT 'city', city, count(*) FROM dim_customer GROUP BY city
UNION ALL SELECT 'reference_city', reference_city, count(*) FROM dim_customer GROUP BY reference_city
