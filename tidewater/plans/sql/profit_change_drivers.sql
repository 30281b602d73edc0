-- needs: transaction_profit
-- Profit change from 2023 to 2024 per product, by volume, sale price, dollar cost and exchange rate.
WITH yearly AS (
    SELECT product_id, year(sale_date) AS y, sum(quantity) AS q, sum(total_amount) AS r, sum(total_cost) AS c,
           sum(usd_price * quantity) AS d
    FROM transaction_profit
    WHERE product_id IS NOT NULL AND profit IS NOT NULL AND year(sale_date) IN (2023, 2024)
    GROUP BY ALL
), s AS (
    SELECT product_id, coalesce(a.q, 0)::DOUBLE AS q0, coalesce(b.q, 0)::DOUBLE AS q1,
           coalesce(a.r, 0) AS r0, coalesce(b.r, 0) AS r1, coalesce(a.c, 0) AS c0, coalesce(b.c, 0) AS c1,
           coalesce(a.d, 0)::DOUBLE AS d0, coalesce(b.d, 0)::DOUBLE AS d1
    FROM (SELECT * FROM yearly WHERE y = 2023) a FULL JOIN (SELECT * FROM yearly WHERE y = 2024) b USING (product_id)
), k AS (SELECT *, q0 > 0 AND q1 > 0 AND d0 > 0 AND d1 > 0 AS usual FROM s)
SELECT product_id, CAST(r0 - c0 AS DECIMAL(28,2)) AS profit_2023, CAST(r1 - c1 AS DECIMAL(28,2)) AS profit_2024,
       CASE WHEN usual THEN (q1 / q0 - 1) * (r0 - c0)::DOUBLE ELSE ((r1 - c1) - (r0 - c0))::DOUBLE END AS volume_effect,
       CASE WHEN usual THEN r1::DOUBLE - q1 / q0 * r0::DOUBLE ELSE 0 END AS price_effect,
       CASE WHEN usual THEN (q1 / q0 * d0 - d1) * c0::DOUBLE / d0 ELSE 0 END AS usd_cost_effect,
       CASE WHEN usual THEN d1 * c0::DOUBLE / d0 - c1::DOUBLE ELSE 0 END AS rate_effect
FROM k
