-- needs: fact_sales
-- Share of all sales held by the top fifth of products by sale count.
WITH c AS (SELECT product_id, count(*) AS n FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id),
k AS (SELECT count(*) AS products, CAST(floor(count(*) * 0.2) AS BIGINT) AS top_products, sum(n) AS total FROM c),
r AS (SELECT n, row_number() OVER (ORDER BY n DESC, product_id) AS pos FROM c)
SELECT k.products, k.top_products,
       CAST(coalesce((SELECT sum(n) FROM r WHERE pos <= k.top_products), 0) AS BIGINT) AS top_sales,
       CAST(k.total AS BIGINT) AS total_sales,
       coalesce((SELECT sum(n) FROM r WHERE pos <= k.top_products), 0) / k.total AS share
FROM k
