-- needs: dim_product
-- Products, mean, median and maximum list price per category.
SELECT category, count(*) AS products, avg(CAST(sale_price AS DOUBLE)) AS avg_price,
       quantile_cont(CAST(sale_price AS DOUBLE), 0.5) AS median_price, max(sale_price) AS max_price
FROM dim_product GROUP BY category
