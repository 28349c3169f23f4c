-- Daily recharge amount and count trends at the latest recharge day.
WITH counted AS (
    SELECT analytic_id, crm_subscription_id, CAST(timezone('UTC', event_ts) AS DATE) AS event_day,
           amount AS topup_amount, 1 AS topup_count
    FROM (SELECT DISTINCT * FROM topup_events WHERE status = 'ok')
),
anchors AS (
    SELECT i AS snapshot, CAST(a0 - to_months(i) AS DATE) AS anchor
    FROM (SELECT max(event_day) AS a0 FROM counted), range(0, 1) t(i)
),
lagged AS (
    SELECT c.*, s.snapshot, s.anchor, date_diff('day', c.event_day, s.anchor) AS lag
    FROM counted c, anchors s
),
lags AS (
    SELECT analytic_id, crm_subscription_id, snapshot, strftime(anchor, '%Y-%m-%d') AS month_id,
        sum(CASE WHEN lag = 6 THEN topup_amount END) AS topup_amount_tm6,
        sum(CASE WHEN lag = 6 THEN topup_count END) AS topup_count_tm6,
        sum(CASE WHEN lag = 5 THEN topup_amount END) AS topup_amount_tm5,
        sum(CASE WHEN lag = 5 THEN topup_count END) AS topup_count_tm5,
        sum(CASE WHEN lag = 4 THEN topup_amount END) AS topup_amount_tm4,
        sum(CASE WHEN lag = 4 THEN topup_count END) AS topup_count_tm4,
        sum(CASE WHEN lag = 3 THEN topup_amount END) AS topup_amount_tm3,
        sum(CASE WHEN lag = 3 THEN topup_count END) AS topup_count_tm3,
        sum(CASE WHEN lag = 2 THEN topup_amount END) AS topup_amount_tm2,
        sum(CASE WHEN lag = 2 THEN topup_count END) AS topup_count_tm2,
        sum(CASE WHEN lag = 1 THEN topup_amount END) AS topup_amount_tm1,
        sum(CASE WHEN lag = 1 THEN topup_count END) AS topup_count_tm1,
        sum(CASE WHEN lag = 0 THEN topup_amount END) AS topup_amount_tm0,
        sum(CASE WHEN lag = 0 THEN topup_count END) AS topup_count_tm0
    FROM lagged
    WHERE lag BETWEEN 0 AND 6
    GROUP BY analytic_id, crm_subscription_id, snapshot, anchor
)
SELECT analytic_id,
       crm_subscription_id,
       month_id,
       CAST((coalesce(CAST(topup_amount_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(topup_amount_tm2 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_topup_amount_wm0,
       CAST((coalesce(CAST(topup_amount_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(topup_amount_tm4 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_topup_amount_wm1,
       CAST((coalesce(CAST(topup_amount_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(topup_amount_tm6 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_topup_amount_wm2,
       CAST((coalesce(CAST(topup_count_tm0 AS BIGINT), 0) * 2 + coalesce(CAST(topup_count_tm2 AS BIGINT), 0) * -2) AS DOUBLE) / 4.0 AS velo_m_window_topup_count_wm0,
       CAST((coalesce(CAST(topup_count_tm2 AS BIGINT), 0) * 2 + coalesce(CAST(topup_count_tm4 AS BIGINT), 0) * -2) AS DOUBLE) / 4.0 AS velo_m_window_topup_count_wm1,
       CAST((coalesce(CAST(topup_count_tm4 AS BIGINT), 0) * 2 + coalesce(CAST(topup_count_tm6 AS BIGINT), 0) * -2) AS DOUBLE) / 4.0 AS velo_m_window_topup_count_wm2,
       CAST(((coalesce(CAST(topup_amount_tm0 * 100 AS BIGINT), 0) + coalesce(CAST(topup_amount_tm1 * 100 AS BIGINT), 0) + coalesce(CAST(topup_amount_tm2 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(topup_amount_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(topup_amount_tm2 * 100 AS BIGINT), 0) * -2) * 36) AS DOUBLE) / 2400.0 AS velo_b_window_topup_amount_wm0,
       CAST(((coalesce(CAST(topup_amount_tm2 * 100 AS BIGINT), 0) + coalesce(CAST(topup_amount_tm3 * 100 AS BIGINT), 0) + coalesce(CAST(topup_amount_tm4 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(topup_amount_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(topup_amount_tm4 * 100 AS BIGINT), 0) * -2) * 24) AS DOUBLE) / 2400.0 AS velo_b_window_topup_amount_wm1,
       CAST(((coalesce(CAST(topup_amount_tm4 * 100 AS BIGINT), 0) + coalesce(CAST(topup_amount_tm5 * 100 AS BIGINT), 0) + coalesce(CAST(topup_amount_tm6 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(topup_amount_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(topup_amount_tm6 * 100 AS BIGINT), 0) * -2) * 12) AS DOUBLE) / 2400.0 AS velo_b_window_topup_amount_wm2,
       CAST(((coalesce(CAST(topup_count_tm0 AS BIGINT), 0) + coalesce(CAST(topup_count_tm1 AS BIGINT), 0) + coalesce(CAST(topup_count_tm2 AS BIGINT), 0)) * 8 - (coalesce(CAST(topup_count_tm0 AS BIGINT), 0) * 2 + coalesce(CAST(topup_count_tm2 AS BIGINT), 0) * -2) * 36) AS DOUBLE) / 24.0 AS velo_b_window_topup_count_wm0,
       CAST(((coalesce(CAST(topup_count_tm2 AS BIGINT), 0) + coalesce(CAST(topup_count_tm3 AS BIGINT), 0) + coalesce(CAST(topup_count_tm4 AS BIGINT), 0)) * 8 - (coalesce(CAST(topup_count_tm2 AS BIGINT), 0) * 2 + coalesce(CAST(topup_count_tm4 AS BIGINT), 0) * -2) * 24) AS DOUBLE) / 24.0 AS velo_b_window_topup_count_wm1,
       CAST(((coalesce(CAST(topup_count_tm4 AS BIGINT), 0) + coalesce(CAST(topup_count_tm5 AS BIGINT), 0) + coalesce(CAST(topup_count_tm6 AS BIGINT), 0)) * 8 - (coalesce(CAST(topup_count_tm4 AS BIGINT), 0) * 2 + coalesce(CAST(topup_count_tm6 AS BIGINT), 0) * -2) * 12) AS DOUBLE) / 24.0 AS velo_b_window_topup_count_wm2,
       CAST(((coalesce(CAST(topup_amount_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(topup_amount_tm2 * 100 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(topup_amount_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(topup_amount_tm6 * 100 AS BIGINT), 0) * -2) * -2) AS DOUBLE) / 1600.0 AS accel_m_window_topup_amount,
       CAST(((coalesce(CAST(topup_count_tm0 AS BIGINT), 0) * 2 + coalesce(CAST(topup_count_tm2 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(topup_count_tm4 AS BIGINT), 0) * 2 + coalesce(CAST(topup_count_tm6 AS BIGINT), 0) * -2) * -2) AS DOUBLE) / 16.0 AS accel_m_window_topup_count,
       CAST((((coalesce(CAST(topup_amount_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(topup_amount_tm2 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(topup_amount_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(topup_amount_tm4 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(topup_amount_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(topup_amount_tm6 * 100 AS BIGINT), 0) * -2)) * 8 - ((coalesce(CAST(topup_amount_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(topup_amount_tm2 * 100 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(topup_amount_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(topup_amount_tm6 * 100 AS BIGINT), 0) * -2) * -2) * 12) AS DOUBLE) / 9600.0 AS accel_b_window_topup_amount,
       CAST((((coalesce(CAST(topup_count_tm0 AS BIGINT), 0) * 2 + coalesce(CAST(topup_count_tm2 AS BIGINT), 0) * -2) + (coalesce(CAST(topup_count_tm2 AS BIGINT), 0) * 2 + coalesce(CAST(topup_count_tm4 AS BIGINT), 0) * -2) + (coalesce(CAST(topup_count_tm4 AS BIGINT), 0) * 2 + coalesce(CAST(topup_count_tm6 AS BIGINT), 0) * -2)) * 8 - ((coalesce(CAST(topup_count_tm0 AS BIGINT), 0) * 2 + coalesce(CAST(topup_count_tm2 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(topup_count_tm4 AS BIGINT), 0) * 2 + coalesce(CAST(topup_count_tm6 AS BIGINT), 0) * -2) * -2) * 12) AS DOUBLE) / 96.0 AS accel_b_window_topup_count
FROM lags
