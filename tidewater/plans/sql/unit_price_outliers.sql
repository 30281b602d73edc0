-- needs: silver_sales
-- Sales whose unit price is above the upper interquartile fence.
WITH u AS (SELECT id, CAST(total AS DOUBLE) / qtd AS unit_price FROM silver_sales WHERE qtd > 0 AND total IS NOT NULL),
f AS (SELECT quantile_cont(unit_price, 0.75) + 1.5 * (quantile_cont(unit_price, 0.75) - quantile_cont(unit_price, 0.25)) AS fence FROM u)
SELECT u.id, u.unit_price, f.fence FROM u, f WHERE u.unit_price > f.fence
