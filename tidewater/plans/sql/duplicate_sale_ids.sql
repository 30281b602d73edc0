-- needs: _non_empty_sales
-- Trimmed ids on two or more non-empty lines, with their distinct versions.
WITH v AS (
    SELECT trim(id) AS tid, id, id_client, id_product, qtd, total, sale_date, ingested_at, count(*) AS n
    FROM _non_empty_sales WHERE trim(id) <> '' GROUP BY ALL
)
SELECT tid AS id, sum(n) AS lines, count(*) AS versions FROM v GROUP BY tid HAVING sum(n) >= 2
