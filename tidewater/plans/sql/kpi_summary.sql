-- needs: transaction_profit, dim_product, dim_customer
-- Sales, revenue, cost, profit and margin overall, per year, quarter, category, state and year by category.
WITH cats AS (SELECT id AS product_id, min(category) AS category FROM dim_product WHERE id IS NOT NULL GROUP BY id),
states AS (SELECT id AS client_id, min(state) AS state FROM dim_customer WHERE id IS NOT NULL GROUP BY id),
sales AS (
    SELECT CAST(year(t.sale_date) AS INTEGER) AS year, CAST(quarter(t.sale_date) AS INTEGER) AS quarter,
           c.category, s.state, t.total_amount, t.profit
    FROM transaction_profit t
    LEFT JOIN cats c USING (product_id)
    LEFT JOIN states s USING (client_id)
    WHERE t.sale_date IS NOT NULL
), levels AS (
    SELECT 'total' AS level, NULL::INTEGER AS year, NULL::INTEGER AS quarter, NULL::VARCHAR AS category, NULL::VARCHAR AS state,
           count(*) AS sales, sum(total_amount) AS revenue, coalesce(sum(profit), 0) AS profit FROM sales
    UNION ALL SELECT 'year', year, NULL, NULL, NULL, count(*), sum(total_amount), coalesce(sum(profit), 0)
        FROM sales GROUP BY year
    UNION ALL SELECT 'quarter', year, quarter, NULL, NULL, count(*), sum(total_amount), coalesce(sum(profit), 0)
        FROM sales GROUP BY year, quarter
    UNION ALL SELECT 'category', NULL, NULL, category, NULL, count(*), sum(total_amount), coalesce(sum(profit), 0)
        FROM sales GROUP BY category
    UNION ALL SELECT 'state', NULL, NULL, NULL, state, count(*), sum(total_amount), coalesce(sum(profit), 0)
        FROM sales GROUP BY state
    UNION ALL SELECT 'year_category', year, NULL, category, NULL, count(*), sum(total_amount), coalesce(sum(profit), 0)
        FROM sales GROUP BY year, category
)
SELECT level, year, quarter, category, state, CAST(sales AS BIGINT) AS sales,
       CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(revenue - profit AS DECIMAL(29,2)) AS cost,
       CAST(profit AS DECIMAL(28,2)) AS profit,
       CASE WHEN revenue <> 0 THEN CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin
FROM levels
