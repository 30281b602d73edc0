-- Silver costs: one typed row per price-history entry, without repeats.
SELECT DISTINCT
    product_id,
    trim(product_name) AS product_name,
    lower(trim(category)) AS category,
    CASE WHEN regexp_full_match(h.start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(h.start_date, '%d/%m/%Y') AS DATE) END AS start_date,
    CAST(h.usd_price AS DECIMAL(10,2)) AS usd_price
FROM import_costs, UNNEST(historic_data) AS u(h)
