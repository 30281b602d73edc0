-- needs: silver_costs
-- Products with several different prices starting on the same day.
SELECT product_id, start_date, count(DISTINCT usd_price) AS prices, min(usd_price) AS min_price, max(usd_price) AS max_price
FROM silver_costs WHERE start_date IS NOT NULL
GROUP BY product_id, start_date HAVING count(DISTINCT usd_price) >= 2
