-- needs: fact_sales, fact_costs, dim_exchange_rate
-- Every sale costed at the USD price in force on its date (as-of join) and that day's rate.
WITH c AS (
    SELECT product_id, start_date, max(usd_price) AS usd_price
    FROM fact_costs WHERE start_date IS NOT NULL
    GROUP BY product_id, start_date
), priced AS (
    SELECT s.*, c.usd_price
    FROM fact_sales s ASOF LEFT JOIN c ON s.product_id = c.product_id AND s.sale_date >= c.start_date
), costed AS (
    SELECT p.*, r.usd_to_brl,
           CAST(round(p.usd_price * r.usd_to_brl, 2) AS DECIMAL(18,2)) AS unit_cost,
           CAST(round(p.usd_price * r.usd_to_brl * p.quantity, 2) AS DECIMAL(18,2)) AS total_cost
    FROM priced p LEFT JOIN dim_exchange_rate r ON r.date = p.sale_date
)
SELECT id, client_id, product_id, sale_date, quantity, total_amount, usd_price, usd_to_brl,
       unit_cost, total_cost, CAST(total_amount - total_cost AS DECIMAL(18,2)) AS profit,
       (total_amount - total_cost) < 0 AS is_loss
FROM costed
