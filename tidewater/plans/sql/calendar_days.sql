-- Calendar of the warehouse, 2016-01-01 to 2025-12-31.
SELECT CAST(d AS DATE) AS date,
       CAST(dayofweek(d) AS INTEGER) AS day_of_week,
       ['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira',
        'Sexta-feira', 'Sábado'][dayofweek(d) + 1] AS day_name
FROM generate_series(DATE '2016-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS t(d)
