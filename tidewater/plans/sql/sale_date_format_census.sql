-- needs: _non_empty_sales
-- Lines per date shape and text length.
SELECT CASE WHEN sale_date IS NULL THEN 'null'
            WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'iso'
            WHEN regexp_full_match(sale_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN 'dmy'
            ELSE 'other' END AS format,
       CAST(length(sale_date) AS INTEGER) AS length, count(*) AS lines
FROM _non_empty_sales GROUP BY ALL
