-- needs: fact_sales
-- Per sale month up to June 2024: revenue known by then, expected in the end, and known today.
WITH months AS (SELECT unnest(range(DATE '2023-01-01', DATE '2024-06-02', INTERVAL 1 MONTH))::DATE AS month),
lines AS (
    SELECT CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS BIGINT) END AS sale,
           CASE WHEN regexp_full_match(trim(total), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(total) AS DECIMAL(10,2)) END AS amount,
           CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(sale_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(sale_date, '%d-%m-%Y') AS DATE) END AS day, *
    FROM sales_raw),
snapshots AS (
    SELECT x.month AS seen, amount, date_trunc('month', day)::DATE AS month
    FROM months x JOIN lines ON ingested_at < x.month + INTERVAL 1 MONTH
    WHERE sale IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY x.month, sale ORDER BY ingested_at DESC, id DESC NULLS LAST, id_client DESC NULLS LAST,
        id_product DESC NULLS LAST, qtd DESC NULLS LAST, total DESC NULLS LAST, sale_date DESC NULLS LAST) = 1),
known AS (
    SELECT m.month, date_diff('month', m.month, x.month) AS wait, coalesce(sum(amount), 0) AS known
    FROM months m JOIN months x ON x.month >= m.month LEFT JOIN snapshots s ON s.month = m.month AND s.seen = x.month GROUP BY ALL),
growth AS (
    SELECT a.wait, CASE WHEN sum(a.known) <> 0 THEN sum(b.known)::DOUBLE / sum(a.known)::DOUBLE ELSE 1 END AS growth
    FROM known a JOIN known b ON b.month = a.month AND b.wait = a.wait + 1 GROUP BY 1),
last AS (SELECT * FROM known WHERE wait = date_diff('month', month, DATE '2024-06-01')),
expected AS (SELECT month, known, known::DOUBLE * coalesce((SELECT product(growth) FROM growth g WHERE g.wait >= l.wait), 1) AS expected FROM last l)
SELECT month, known::DECIMAL(20,2) AS known_revenue, expected AS expected_revenue, expected - known::DOUBLE AS to_come,
       coalesce((SELECT sum(total_amount) FROM fact_sales WHERE date_trunc('month', sale_date) = month), 0)::DECIMAL(20,2) AS actual_revenue
FROM expected
