-- The reporting period, 2023-01-01 to 2024-12-31, one row per day.
SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS t(d)
