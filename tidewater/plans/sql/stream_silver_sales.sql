-- needs: silver_sales
-- Sales streamed into silver: once every line has arrived, the silver sales.
SELECT * FROM silver_sales
