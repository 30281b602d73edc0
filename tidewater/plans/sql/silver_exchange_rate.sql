-- Silver exchange rate: ISO date and four-decimal rate; unparseable dates dropped.
SELECT date, usd_to_brl FROM (
    SELECT CASE WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS date,
           TRY_CAST(trim(valor) AS DECIMAL(10,4)) AS usd_to_brl
    FROM usd_brl_quotes)
WHERE date IS NOT NULL
