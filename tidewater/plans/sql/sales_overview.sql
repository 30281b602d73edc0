-- needs: _non_empty_sales, silver_sales
-- One-row profile of the sales file.
SELECT (SELECT count(*) FROM sales_raw) AS lines,
       (SELECT count(*) FROM sales_raw) - (SELECT count(*) FROM _non_empty_sales) AS empty_lines,
       7 AS columns,
       count(*) AS sales, min(sale_date) AS first_date, max(sale_date) AS last_date,
       min(total) AS min_total, max(total) AS max_total, round(avg(total), 2) AS mean_total
FROM silver_sales
