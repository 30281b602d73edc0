-- Events of a user with no more than 30 minutes between neighbours, as visits.
WITH known AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, TRUE)::INT AS opens FROM known WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
placed AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(value) FILTER (event_type = 'purchase'), 0)::DOUBLE AS purchase_value
FROM placed GROUP BY user_id, visit
