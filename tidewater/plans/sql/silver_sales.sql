-- Silver sales: typed lines, one per id, the latest delivery winning.
WITH lines AS (
    SELECT * FROM sales_raw
    WHERE NOT ((id IS NULL OR regexp_full_match(id, '\s*'))
           AND (id_client IS NULL OR regexp_full_match(id_client, '\s*'))
           AND (id_product IS NULL OR regexp_full_match(id_product, '\s*'))
           AND (qtd IS NULL OR regexp_full_match(qtd, '\s*'))
           AND (total IS NULL OR regexp_full_match(total, '\s*'))
           AND (sale_date IS NULL OR regexp_full_match(sale_date, '\s*')))
), typed AS (
    SELECT
        CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS BIGINT) END AS id,
        CASE WHEN regexp_full_match(trim(id_client), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_client) AS BIGINT) END AS id_client,
        CASE WHEN regexp_full_match(trim(id_product), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_product) AS BIGINT) END AS id_product,
        CASE WHEN regexp_full_match(trim(qtd), '[+-]?[0-9]+') THEN TRY_CAST(trim(qtd) AS INTEGER) END AS qtd,
        CASE WHEN regexp_full_match(trim(total), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(total) AS DECIMAL(10,2)) END AS total,
        CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE)
             WHEN regexp_full_match(sale_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(sale_date, '%d-%m-%Y') AS DATE)
        END AS sale_date,
        ingested_at,
        id AS r1, id_client AS r2, id_product AS r3, qtd AS r4, total AS r5, sale_date AS r6
    FROM lines
)
SELECT id, id_client, id_product, qtd, total, sale_date, ingested_at
FROM typed
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY ingested_at DESC, r1 DESC NULLS LAST, r2 DESC NULLS LAST, r3 DESC NULLS LAST,
             r4 DESC NULLS LAST, r5 DESC NULLS LAST, r6 DESC NULLS LAST) = 1
