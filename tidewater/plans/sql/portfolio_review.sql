-- needs: transaction_profit
-- Products by revenue in 2024, with class, profit and the variation of monthly demand.
WITH sold AS (SELECT * FROM transaction_profit WHERE product_id IS NOT NULL AND year(sale_date) = 2024),
per AS (SELECT product_id, coalesce(sum(total_amount), 0) AS revenue, coalesce(sum(profit), 0) AS profit FROM sold GROUP BY 1),
units AS (SELECT p.product_id, m.month, coalesce(sum(quantity), 0) AS units
          FROM per p CROSS JOIN range(1, 13) m(month)
          LEFT JOIN sold s ON s.product_id = p.product_id AND month(s.sale_date) = m.month GROUP BY ALL),
variation AS (SELECT product_id, CASE WHEN avg(units) > 0 THEN stddev_pop(units) / avg(units) END AS demand_variation FROM units GROUP BY 1),
shares AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS rank,
                  CASE WHEN sum(revenue) OVER () > 0 THEN (sum(revenue) OVER (ORDER BY revenue DESC, product_id) - revenue)::DOUBLE
                       / (sum(revenue) OVER ())::DOUBLE END AS share_before FROM per)
SELECT product_id, rank, revenue::DECIMAL(20,2) AS revenue, profit::DECIMAL(28,2) AS profit, share_before,
       CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS class, demand_variation
FROM shares JOIN variation USING (product_id)
