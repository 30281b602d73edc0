-- needs: silver_sales, fact_sales
-- Total revenue and rows in silver sales and in the gold fact.
SELECT (SELECT count(*) FROM silver_sales) AS rows_silver, (SELECT count(*) FROM fact_sales) AS rows_gold,
       CAST((SELECT sum(total) FROM silver_sales) AS DECIMAL(20,2)) AS silver_total,
       CAST((SELECT sum(total_amount) FROM fact_sales) AS DECIMAL(20,2)) AS gold_total,
       CAST((SELECT sum(total_amount) FROM fact_sales) - (SELECT sum(total) FROM silver_sales) AS DECIMAL(21,2)) AS difference
