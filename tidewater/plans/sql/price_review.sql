-- needs: dim_product, fact_costs, dim_exchange_rate
-- List prices against the import cost in reais at the end of the sales period.
WITH in_force AS (
    SELECT product_id, max(usd_price) AS usd_price
    FROM fact_costs c
    WHERE start_date = (SELECT max(start_date) FROM fact_costs x
                        WHERE x.product_id = c.product_id AND x.start_date <= DATE '2024-12-31')
    GROUP BY product_id
), priced AS (
    SELECT p.id AS product_id, p.name, p.category, p.sale_price, f.usd_price, r.usd_to_brl,
           CAST(round(f.usd_price * r.usd_to_brl, 2) AS DECIMAL(18,2)) AS unit_cost
    FROM dim_product p LEFT JOIN in_force f ON f.product_id = p.id
    LEFT JOIN dim_exchange_rate r ON r.date = DATE '2024-12-31'
)
SELECT *, CAST(sale_price - unit_cost AS DECIMAL(18,2)) AS unit_profit, sale_price < unit_cost AS below_cost,
       CAST(sale_price AS DOUBLE) / nullif(CAST(usd_price AS DOUBLE), 0) AS break_even_rate
FROM priced
