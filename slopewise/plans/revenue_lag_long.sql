-- Revenue lag snapshots in long form, one row per present lag and measure.
WITH counted AS (
    SELECT DISTINCT analytic_id, register_date, crm_subscription_id, month_id, ddate,
           rev_voice, rev_sms, rev_data, rev_vas, rev_roaming, month_start
    FROM (
        SELECT *, CAST(date_trunc('month', month_id) AS DATE) AS month_start,
               max(ddate) OVER (PARTITION BY crm_subscription_id, date_trunc('month', month_id)) AS latest_load
        FROM revenue_monthly
        WHERE month_id IS NOT NULL
    )
    WHERE ddate = latest_load
),
anchors AS (
    SELECT i AS snapshot, CAST(a0 - to_months(i) AS DATE) AS anchor
    FROM (SELECT CAST(date_trunc('month', max(month_id)) AS DATE) AS a0 FROM revenue_monthly), range(0, 4) t(i)
),
lagged AS (
    SELECT c.*, s.snapshot, s.anchor,
           (year(s.anchor) * 12 + month(s.anchor)) - (year(c.month_start) * 12 + month(c.month_start)) AS lag
    FROM counted c, anchors s
),
per_lag AS (
    SELECT analytic_id, register_date, anchor, lag, sum(rev_voice) AS rev_voice, sum(rev_sms) AS rev_sms, sum(rev_data) AS rev_data, sum(rev_vas) AS rev_vas, sum(rev_roaming) AS rev_roaming
    FROM lagged WHERE lag BETWEEN 0 AND 6
    GROUP BY analytic_id, register_date, anchor, lag
)
SELECT analytic_id, register_date, strftime(anchor, '%Y-%m-%d') AS month_id, 'rev_voice' AS measure, CAST(lag AS INTEGER) AS lag, CAST(rev_voice AS DECIMAL(22,2)) AS value FROM per_lag
UNION ALL
SELECT analytic_id, register_date, strftime(anchor, '%Y-%m-%d') AS month_id, 'rev_sms' AS measure, CAST(lag AS INTEGER) AS lag, CAST(rev_sms AS DECIMAL(22,2)) AS value FROM per_lag
UNION ALL
SELECT analytic_id, register_date, strftime(anchor, '%Y-%m-%d') AS month_id, 'rev_data' AS measure, CAST(lag AS INTEGER) AS lag, CAST(rev_data AS DECIMAL(22,2)) AS value FROM per_lag
UNION ALL
SELECT analytic_id, register_date, strftime(anchor, '%Y-%m-%d') AS month_id, 'rev_vas' AS measure, CAST(lag AS INTEGER) AS lag, CAST(rev_vas AS DECIMAL(22,2)) AS value FROM per_lag
UNION ALL
SELECT analytic_id, register_date, strftime(anchor, '%Y-%m-%d') AS month_id, 'rev_roaming' AS measure, CAST(lag AS INTEGER) AS lag, CAST(rev_roaming AS DECIMAL(22,2)) AS value FROM per_lag
