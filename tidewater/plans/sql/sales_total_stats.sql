-- needs: silver_sales
-- Count, mean, deviation, min, quartiles and max of quantity and total.
WITH l AS (
    SELECT 'qtd' AS column_name, CAST(qtd AS DOUBLE) AS v FROM silver_sales WHERE qtd IS NOT NULL
    UNION ALL SELECT 'total', CAST(total AS DOUBLE) FROM silver_sales WHERE total IS NOT NULL
)
SELECT column_name, count(*) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM l GROUP BY column_name
