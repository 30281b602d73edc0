-- needs: silver_costs
-- Cost-history fact with a gap-free id in product, date and price order.
SELECT row_number() OVER (ORDER BY product_id, start_date NULLS LAST, usd_price NULLS LAST) AS id,
       product_id, start_date, usd_price
FROM (SELECT DISTINCT product_id, start_date, usd_price FROM silver_costs)
