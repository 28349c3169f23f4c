-- Raw usage rows inside the ninety-day lookback of the greatest day_id.
SELECT u.*
FROM usage_daily u, (SELECT max(day_id) AS a FROM usage_daily) m
WHERE u.day_id > CAST(m.a - INTERVAL 90 DAY AS DATE) AND u.day_id <= m.a
