-- needs: fact_sales, silver_exchange_rate
-- Each dated sale with the last quote on or before its date.
SELECT s.id, s.sale_date, r.date AS quote_date, r.usd_to_brl
FROM (SELECT id, sale_date FROM fact_sales WHERE sale_date IS NOT NULL) s
ASOF LEFT JOIN silver_exchange_rate r ON s.sale_date >= r.date
