-- needs: silver_sales
-- Ranges and counts of NULL, non-positive, negative and future values.
SELECT min(qtd) AS qty_min, max(qtd) AS qty_max, count(*) FILTER (WHERE qtd IS NULL) AS qty_nulls,
       count(*) FILTER (WHERE qtd <= 0) AS qty_non_positive,
       min(total) AS total_min, max(total) AS total_max, avg(CAST(total AS DOUBLE)) AS total_mean,
       count(*) FILTER (WHERE total IS NULL) AS total_nulls, count(*) FILTER (WHERE total < 0) AS total_negative,
       min(sale_date) AS date_min, max(sale_date) AS date_max,
       count(*) FILTER (WHERE sale_date IS NULL) AS date_nulls,
       count(*) FILTER (WHERE sale_date > DATE '2025-01-01') AS date_future
FROM silver_sales
