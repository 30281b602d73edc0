-- needs: transaction_profit
-- Per product: revenue, money lost on losing sales and the loss as % of revenue.
WITH p AS (
    SELECT product_id, sum(total_amount) AS revenue,
           coalesce(sum(CASE WHEN profit < 0 THEN -profit END), 0) AS gross_loss
    FROM transaction_profit WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT product_id, CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(gross_loss AS DECIMAL(28,2)) AS gross_loss,
       CASE WHEN revenue <> 0 THEN round(CAST(gross_loss AS DOUBLE) / CAST(revenue AS DOUBLE), 4) * 100 END AS gross_loss_pct
FROM p
