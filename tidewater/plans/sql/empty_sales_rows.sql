-- Empty lines of the sales file: all, all-NULL and blank.
WITH e AS (
    SELECT (SELECT count(*) FROM sales_raw) - (SELECT count(*) FROM (
        SELECT * FROM sales_raw
        WHERE NOT ((id IS NULL OR regexp_full_match(id, '\s*'))
               AND (id_client IS NULL OR regexp_full_match(id_client, '\s*'))
               AND (id_product IS NULL OR regexp_full_match(id_product, '\s*'))
               AND (qtd IS NULL OR regexp_full_match(qtd, '\s*'))
               AND (total IS NULL OR regexp_full_match(total, '\s*'))
               AND (sale_date IS NULL OR regexp_full_match(sale_date, '\s*'))))) AS empty_lines,
    (SELECT count(*) FROM sales_raw WHERE id IS NULL AND id_client IS NULL AND id_product IS NULL
        AND qtd IS NULL AND total IS NULL AND sale_date IS NULL) AS all_null_lines
)
SELECT empty_lines, all_null_lines, empty_lines - all_null_lines AS blank_lines FROM e
