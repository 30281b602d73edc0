-- needs: _known_sales, dim_product
-- Per known customer: revenue, transactions, ticket, categories and products.
WITH t AS (
    SELECT client_id, sum(total_amount) AS revenue, count(*) AS transactions,
           count(DISTINCT product_id) AS products
    FROM _known_sales GROUP BY client_id
), c AS (
    SELECT s.client_id, count(DISTINCT p.category) AS categories
    FROM _known_sales s JOIN dim_product p ON p.id = s.product_id GROUP BY s.client_id
)
SELECT t.client_id, CAST(t.revenue AS DECIMAL(20,2)) AS revenue, t.transactions,
       CAST(t.revenue AS DOUBLE) / t.transactions AS ticket,
       coalesce(c.categories, 0) AS categories, t.products
FROM t LEFT JOIN c USING (client_id)
