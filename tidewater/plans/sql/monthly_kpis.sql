-- needs: transaction_profit, dim_product
-- Revenue, cost, profit and margin per month and category.
WITH cats AS (SELECT id AS product_id, min(category) AS category FROM dim_product WHERE id IS NOT NULL GROUP BY id),
agg AS (
    SELECT CAST(year(t.sale_date) AS INTEGER) AS year, CAST(month(t.sale_date) AS INTEGER) AS month, c.category,
           sum(t.total_amount) AS revenue, coalesce(sum(t.profit), 0) AS profit
    FROM transaction_profit t LEFT JOIN cats c USING (product_id)
    WHERE t.sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT year, month, category, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST(revenue - profit AS DECIMAL(29,2)) AS cost, CAST(profit AS DECIMAL(28,2)) AS profit,
       CASE WHEN revenue <> 0 THEN CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin
FROM agg
