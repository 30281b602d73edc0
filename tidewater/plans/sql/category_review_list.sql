-- needs: category_mapping
-- Raw spellings no rule recognises, with the catalogue lines that use them.
SELECT m.raw_category, (SELECT count(*) FROM products_raw p WHERE p.actual_category IS NOT DISTINCT FROM m.raw_category) AS lines
FROM category_mapping m WHERE m.clean_category = 'Review Needed'
