-- Category mapping: every distinct raw spelling with its clean label.
WITH spellings AS (
    SELECT DISTINCT actual_category AS raw_category,
           lower(regexp_replace(actual_category, '\s', '', 'g')) AS k
    FROM products_raw
)
SELECT raw_category,
       CASE WHEN k IS NULL THEN 'Review Needed'
            WHEN contains(k, 'eletr') THEN 'Eletrônicos'
            WHEN contains(k, 'ncora') THEN 'Ancoragem'
            WHEN contains(k, 'prop') THEN 'Propulsão'
            ELSE 'Review Needed' END AS clean_category
FROM spellings
