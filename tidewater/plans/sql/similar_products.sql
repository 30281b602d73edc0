-- needs: item_similarity, _product_names
-- For every product, the five most similar other products.
WITH both_ways AS (
    SELECT product_a AS anchor_id, product_b AS product_id, cosine FROM item_similarity
    UNION ALL SELECT product_b, product_a, cosine FROM item_similarity
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY anchor_id ORDER BY cosine DESC, product_id) AS INTEGER) AS rank
    FROM both_ways WHERE cosine > 0
)
SELECT r.anchor_id, r.rank, r.product_id, n.name, r.cosine
FROM ranked r LEFT JOIN _product_names n USING (product_id) WHERE r.rank <= 5
