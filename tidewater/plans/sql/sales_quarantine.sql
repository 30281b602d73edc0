-- needs: _non_empty_sales
-- Non-empty sales lines with a missing or malformed field, and the first rule they fail.
WITH checked AS (
    SELECT *,
        CASE
            WHEN id IS NULL OR regexp_full_match(id, '\s*') THEN 'missing_id'
            WHEN NOT regexp_full_match(trim(id), '[+-]?[0-9]+') OR TRY_CAST(trim(id) AS BIGINT) IS NULL THEN 'bad_id'
            WHEN (NOT (id_client IS NULL OR regexp_full_match(id_client, '\s*'))
                  AND (NOT regexp_full_match(trim(id_client), '[+-]?[0-9]+') OR TRY_CAST(trim(id_client) AS BIGINT) IS NULL))
              OR (NOT (id_product IS NULL OR regexp_full_match(id_product, '\s*'))
                  AND (NOT regexp_full_match(trim(id_product), '[+-]?[0-9]+') OR TRY_CAST(trim(id_product) AS BIGINT) IS NULL))
              OR (NOT (qtd IS NULL OR regexp_full_match(qtd, '\s*'))
                  AND (NOT regexp_full_match(trim(qtd), '[+-]?[0-9]+') OR TRY_CAST(trim(qtd) AS INTEGER) IS NULL))
              OR (NOT (total IS NULL OR regexp_full_match(total, '\s*'))
                  AND (NOT regexp_full_match(trim(total), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                       OR TRY_CAST(trim(total) AS DECIMAL(10,2)) IS NULL))
              THEN 'bad_number'
            WHEN (CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE)
                       WHEN regexp_full_match(sale_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(sale_date, '%d-%m-%Y') AS DATE)
                  END) IS NULL THEN 'bad_date'
        END AS reason
    FROM _non_empty_sales
)
SELECT id, id_client, id_product, qtd, total, sale_date, ingested_at, reason FROM checked WHERE reason IS NOT NULL
