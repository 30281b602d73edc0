-- needs: customer_profitability
-- Per profit class: customers, their share, and their share of net profit.
WITH k AS (SELECT * FROM customer_profitability WHERE profit_class IS NOT NULL)
SELECT profit_class, count(*) AS customers,
       count(*) / (SELECT count(*) FROM k) AS customer_share,
       CAST(sum(profit) AS DECIMAL(28,2)) AS profit,
       CASE WHEN (SELECT sum(profit) FROM k) <> 0
            THEN CAST(sum(profit) AS DOUBLE) / CAST((SELECT sum(profit) FROM k) AS DOUBLE) END AS profit_share
FROM k GROUP BY profit_class
