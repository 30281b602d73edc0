-- needs: silver_products, category_mapping
-- Product dimension: clean category looked up by the normalised spelling.
WITH labels AS (
    SELECT DISTINCT lower(regexp_replace(raw_category, '\s', '', 'g')) AS k, clean_category
    FROM category_mapping WHERE raw_category IS NOT NULL
)
SELECT p.code AS id, p.name, coalesce(l.clean_category, 'Unknown') AS category, p.price AS sale_price
FROM silver_products p LEFT JOIN labels l ON p.actual_category = l.k
