-- needs: fact_sales
-- Equal-width histogram of sale counts per product, 30 bins.
WITH c AS (SELECT product_id, count(*) AS n FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id),
s AS (SELECT min(n) AS lo, max(n) AS hi, (max(n) - min(n)) / 30.0 AS width FROM c),
b AS (
    SELECT CASE WHEN s.hi = s.lo THEN 1
                ELSE least(CAST(floor((c.n - s.lo) / s.width) AS INTEGER) + 1, 30) END AS bin
    FROM c, s
),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 31) AS t(i))
SELECT bins.bin, s.lo + (bins.bin - 1) * s.width AS lower, s.lo + bins.bin * s.width AS upper,
       (SELECT count(*) FROM b WHERE b.bin = bins.bin) AS products
FROM bins, s
