-- Silver products: one line per raw (name, price, code), typed and normalised.
WITH firsts AS (
    SELECT name, price, code, min(actual_category) AS actual_category
    FROM products_raw
    GROUP BY name, price, code
), joined AS (
    SELECT name, price, code,
           regexp_replace(regexp_replace(actual_category,
               '([\p{L}\p{N}_])\s+([\p{L}\p{N}_])', '\1\2', 'g'),
               '([\p{L}\p{N}_])\s+([\p{L}\p{N}_])', '\1\2', 'g') AS cat
    FROM firsts
)
SELECT trim(name) AS name,
       TRY_CAST(nullif(regexp_replace(replace(price, 'R$', ''), '\s', '', 'g'), '') AS DECIMAL(10,2)) AS price,
       CASE WHEN regexp_full_match(trim(code), '[+-]?[0-9]+') THEN TRY_CAST(trim(code) AS BIGINT) END AS code,
       lower(trim(cat)) AS actual_category
FROM joined
