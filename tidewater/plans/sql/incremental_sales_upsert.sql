-- needs: fact_sales
-- Sales merged batch by batch: once every line is merged, the gold sales fact.
SELECT * FROM fact_sales
