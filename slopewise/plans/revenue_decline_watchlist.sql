-- Entity snapshots whose total revenue falls in the newest window and falls faster than before.
WITH counted AS (
    SELECT DISTINCT analytic_id, register_date, crm_subscription_id, month_id, ddate,
           rev_voice, rev_sms, rev_data, rev_vas, rev_roaming, month_start,
           coalesce(rev_voice, 0) + coalesce(rev_sms, 0) + coalesce(rev_data, 0) + coalesce(rev_vas, 0) + coalesce(rev_roaming, 0) AS total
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
    SELECT c.*, s.snapshot, s.anchor, (year(s.anchor) * 12 + month(s.anchor)) - (year(c.month_start) * 12 + month(c.month_start)) AS lag
    FROM counted c, anchors s
),
lags AS (
    SELECT analytic_id, register_date, snapshot, strftime(anchor, '%Y-%m-%d') AS month_id,
        sum(CASE WHEN lag = 6 THEN total END) AS total_tm6,
        sum(CASE WHEN lag = 5 THEN total END) AS total_tm5,
        sum(CASE WHEN lag = 4 THEN total END) AS total_tm4,
        sum(CASE WHEN lag = 3 THEN total END) AS total_tm3,
        sum(CASE WHEN lag = 2 THEN total END) AS total_tm2,
        sum(CASE WHEN lag = 1 THEN total END) AS total_tm1,
        sum(CASE WHEN lag = 0 THEN total END) AS total_tm0
    FROM lagged
    WHERE lag BETWEEN 0 AND 6
    GROUP BY analytic_id, register_date, snapshot, anchor
),
feats AS (
    SELECT analytic_id, register_date, month_id,
           CAST((coalesce(CAST(total_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(total_tm2 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_total_wm0, CAST(((coalesce(CAST(total_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(total_tm2 * 100 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(total_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(total_tm6 * 100 AS BIGINT), 0) * -2) * -2) AS DOUBLE) / 1600.0 AS accel_m_total
    FROM lags
)
SELECT * FROM feats WHERE velo_m_total_wm0 < 0 AND accel_m_total < 0
