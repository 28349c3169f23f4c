-- Each raw revenue row once per snapshot (four monthly anchors) whose seven-month lookback holds it.
WITH s AS (
    SELECT CAST(a0 - to_months(i) AS DATE) AS anchor
    FROM (SELECT max(month_id) AS a0 FROM revenue_monthly), range(0, 4) t(i)
)
SELECT r.*, strftime(s.anchor, '%Y-%m-%d') AS snapshot_id
FROM revenue_monthly r
JOIN s ON r.month_id > CAST(s.anchor - INTERVAL 7 MONTH AS DATE) AND r.month_id <= s.anchor
