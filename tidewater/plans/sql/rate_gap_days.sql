-- needs: silver_exchange_rate
-- Calendar days without a quote of their own, with the quote they carry and the length of the gap.
WITH q AS (SELECT date, usd_to_brl FROM silver_exchange_rate WHERE usd_to_brl IS NOT NULL),
d AS (SELECT c.date, (SELECT max(date) FROM q WHERE q.date <= c.date AND q.date >= DATE '2016-01-01') AS quote_date
      FROM (SELECT CAST(unnest(generate_series(DATE '2016-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS date) c)
SELECT d.date, d.quote_date, q.usd_to_brl, CAST(d.date - d.quote_date AS INTEGER) AS days_carried,
       CAST(count(*) OVER (PARTITION BY d.quote_date) AS INTEGER) AS gap_days
FROM d JOIN q ON q.date = d.quote_date WHERE d.date <> d.quote_date
