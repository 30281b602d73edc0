-- needs: customer_product_interactions
-- Cosine similarity of product pairs over shared buyers.
WITH b AS (SELECT product_id, count(*) AS n FROM customer_product_interactions GROUP BY product_id),
s AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS shared
    FROM customer_product_interactions x JOIN customer_product_interactions y
      ON x.client_id = y.client_id AND x.product_id < y.product_id
    GROUP BY ALL
)
SELECT s.product_a, s.product_b, s.shared, ba.n AS buyers_a, bb.n AS buyers_b,
       s.shared / sqrt(CAST(ba.n AS DOUBLE) * bb.n) AS cosine
FROM s JOIN b ba ON ba.product_id = s.product_a JOIN b bb ON bb.product_id = s.product_b
