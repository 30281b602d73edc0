-- needs: _non_empty_sales
-- For each candidate format, how many non-NULL sale dates it cannot read.
WITH d AS (SELECT sale_date FROM _non_empty_sales WHERE sale_date IS NOT NULL)
SELECT 'yyyy-MM-dd' AS format, count(*) AS checked,
       count(*) FILTER (WHERE NOT (regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                               AND try_strptime(sale_date, '%Y-%m-%d') IS NOT NULL)) AS failures
FROM d
UNION ALL
SELECT 'dd-MM-yyyy', count(*),
       count(*) FILTER (WHERE NOT (regexp_full_match(sale_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                               AND try_strptime(sale_date, '%d-%m-%Y') IS NOT NULL))
FROM d
