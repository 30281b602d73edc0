-- needs: similar_products, customer_product_interactions
-- The five products per customer, not bought yet, that are most similar to those bought.
WITH scored AS (
    SELECT b.client_id, s.product_id, sum(s.cosine) AS score
    FROM customer_product_interactions b JOIN similar_products s ON s.anchor_id = b.product_id
    WHERE NOT EXISTS (SELECT 1 FROM customer_product_interactions o
                      WHERE o.client_id = b.client_id AND o.product_id = s.product_id)
    GROUP BY ALL
)
SELECT client_id, CAST(row_number() OVER (PARTITION BY client_id ORDER BY round(score, 9) DESC, product_id) AS INTEGER) AS rank,
       product_id, score
FROM scored QUALIFY rank <= 5
