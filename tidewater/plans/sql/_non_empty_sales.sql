-- Sales lines with at least one non-blank text field.
SELECT * FROM sales_raw
WHERE NOT ((id IS NULL OR regexp_full_match(id, '\s*'))
       AND (id_client IS NULL OR regexp_full_match(id_client, '\s*'))
       AND (id_product IS NULL OR regexp_full_match(id_product, '\s*'))
       AND (qtd IS NULL OR regexp_full_match(qtd, '\s*'))
       AND (total IS NULL OR regexp_full_match(total, '\s*'))
       AND (sale_date IS NULL OR regexp_full_match(sale_date, '\s*')))
