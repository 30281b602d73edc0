-- needs: fact_sales, _product_names
-- Every product ranked by number of sales, with units and name.
WITH c AS (
    SELECT product_id, count(*) AS sales, CAST(sum(quantity) AS BIGINT) AS units
    FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT row_number() OVER (ORDER BY c.sales DESC, c.product_id) AS rank, c.product_id, n.name, c.sales, c.units
FROM c LEFT JOIN _product_names n USING (product_id)
