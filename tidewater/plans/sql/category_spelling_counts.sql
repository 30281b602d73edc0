-- Lines and share per raw category spelling.
SELECT actual_category, count(*) AS lines, count(*) / (SELECT count(*) FROM products_raw) AS share
FROM products_raw GROUP BY actual_category
