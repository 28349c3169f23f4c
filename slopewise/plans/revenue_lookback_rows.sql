-- Raw revenue rows inside the seven-month lookback of the greatest month_id.
SELECT r.*
FROM revenue_monthly r, (SELECT max(month_id) AS a FROM revenue_monthly) m
WHERE r.month_id > CAST(m.a - INTERVAL 7 MONTH AS DATE) AND r.month_id <= m.a
