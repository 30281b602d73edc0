-- needs: silver_sales
-- Sale count and revenue per sale date over the silver sales.
SELECT sale_date, count(*) AS sales, CAST(sum(total) AS DECIMAL(20,2)) AS revenue
FROM silver_sales
WHERE sale_date IS NOT NULL
GROUP BY sale_date
