-- Revenue trend features for every monthly anchor with a full seven-month history.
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
    SELECT i AS snapshot, CAST(first_anchor + to_months(i) AS DATE) AS anchor
    FROM (SELECT CAST(date_trunc('month', min(month_id)) + INTERVAL 6 MONTH AS DATE) AS first_anchor,
                 CAST(date_trunc('month', max(month_id)) AS DATE) AS last_anchor FROM revenue_monthly),
         range(0, 1000) t(i)
    WHERE CAST(first_anchor + to_months(i) AS DATE) <= last_anchor
),
lagged AS (
    SELECT c.*, s.snapshot, s.anchor, (year(s.anchor) * 12 + month(s.anchor)) - (year(c.month_start) * 12 + month(c.month_start)) AS lag
    FROM counted c, anchors s
),
lags AS (
    SELECT analytic_id, register_date, snapshot, strftime(anchor, '%Y-%m-%d') AS month_id,
        sum(CASE WHEN lag = 6 THEN rev_voice END) AS rev_voice_tm6,
        sum(CASE WHEN lag = 6 THEN rev_sms END) AS rev_sms_tm6,
        sum(CASE WHEN lag = 6 THEN rev_data END) AS rev_data_tm6,
        sum(CASE WHEN lag = 6 THEN rev_vas END) AS rev_vas_tm6,
        sum(CASE WHEN lag = 6 THEN rev_roaming END) AS rev_roaming_tm6,
        sum(CASE WHEN lag = 5 THEN rev_voice END) AS rev_voice_tm5,
        sum(CASE WHEN lag = 5 THEN rev_sms END) AS rev_sms_tm5,
        sum(CASE WHEN lag = 5 THEN rev_data END) AS rev_data_tm5,
        sum(CASE WHEN lag = 5 THEN rev_vas END) AS rev_vas_tm5,
        sum(CASE WHEN lag = 5 THEN rev_roaming END) AS rev_roaming_tm5,
        sum(CASE WHEN lag = 4 THEN rev_voice END) AS rev_voice_tm4,
        sum(CASE WHEN lag = 4 THEN rev_sms END) AS rev_sms_tm4,
        sum(CASE WHEN lag = 4 THEN rev_data END) AS rev_data_tm4,
        sum(CASE WHEN lag = 4 THEN rev_vas END) AS rev_vas_tm4,
        sum(CASE WHEN lag = 4 THEN rev_roaming END) AS rev_roaming_tm4,
        sum(CASE WHEN lag = 3 THEN rev_voice END) AS rev_voice_tm3,
        sum(CASE WHEN lag = 3 THEN rev_sms END) AS rev_sms_tm3,
        sum(CASE WHEN lag = 3 THEN rev_data END) AS rev_data_tm3,
        sum(CASE WHEN lag = 3 THEN rev_vas END) AS rev_vas_tm3,
        sum(CASE WHEN lag = 3 THEN rev_roaming END) AS rev_roaming_tm3,
        sum(CASE WHEN lag = 2 THEN rev_voice END) AS rev_voice_tm2,
        sum(CASE WHEN lag = 2 THEN rev_sms END) AS rev_sms_tm2,
        sum(CASE WHEN lag = 2 THEN rev_data END) AS rev_data_tm2,
        sum(CASE WHEN lag = 2 THEN rev_vas END) AS rev_vas_tm2,
        sum(CASE WHEN lag = 2 THEN rev_roaming END) AS rev_roaming_tm2,
        sum(CASE WHEN lag = 1 THEN rev_voice END) AS rev_voice_tm1,
        sum(CASE WHEN lag = 1 THEN rev_sms END) AS rev_sms_tm1,
        sum(CASE WHEN lag = 1 THEN rev_data END) AS rev_data_tm1,
        sum(CASE WHEN lag = 1 THEN rev_vas END) AS rev_vas_tm1,
        sum(CASE WHEN lag = 1 THEN rev_roaming END) AS rev_roaming_tm1,
        sum(CASE WHEN lag = 0 THEN rev_voice END) AS rev_voice_tm0,
        sum(CASE WHEN lag = 0 THEN rev_sms END) AS rev_sms_tm0,
        sum(CASE WHEN lag = 0 THEN rev_data END) AS rev_data_tm0,
        sum(CASE WHEN lag = 0 THEN rev_vas END) AS rev_vas_tm0,
        sum(CASE WHEN lag = 0 THEN rev_roaming END) AS rev_roaming_tm0
    FROM lagged
    WHERE lag BETWEEN 0 AND 6
    GROUP BY analytic_id, register_date, snapshot, anchor
)
SELECT analytic_id,
       register_date,
       month_id,
       CAST((coalesce(CAST(rev_voice_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm2 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_voice_wm0,
       CAST((coalesce(CAST(rev_voice_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm4 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_voice_wm1,
       CAST((coalesce(CAST(rev_voice_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm6 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_voice_wm2,
       CAST((coalesce(CAST(rev_sms_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm2 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_sms_wm0,
       CAST((coalesce(CAST(rev_sms_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm4 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_sms_wm1,
       CAST((coalesce(CAST(rev_sms_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm6 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_sms_wm2,
       CAST((coalesce(CAST(rev_data_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm2 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_data_wm0,
       CAST((coalesce(CAST(rev_data_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm4 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_data_wm1,
       CAST((coalesce(CAST(rev_data_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm6 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_data_wm2,
       CAST((coalesce(CAST(rev_vas_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm2 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_vas_wm0,
       CAST((coalesce(CAST(rev_vas_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm4 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_vas_wm1,
       CAST((coalesce(CAST(rev_vas_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm6 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_vas_wm2,
       CAST((coalesce(CAST(rev_roaming_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm2 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_roaming_wm0,
       CAST((coalesce(CAST(rev_roaming_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm4 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_roaming_wm1,
       CAST((coalesce(CAST(rev_roaming_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm6 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_roaming_wm2,
       CAST(((coalesce(CAST(rev_voice_tm0 * 100 AS BIGINT), 0) + coalesce(CAST(rev_voice_tm1 * 100 AS BIGINT), 0) + coalesce(CAST(rev_voice_tm2 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_voice_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm2 * 100 AS BIGINT), 0) * -2) * 36) AS DOUBLE) / 2400.0 AS velo_b_window_rev_voice_wm0,
       CAST(((coalesce(CAST(rev_voice_tm2 * 100 AS BIGINT), 0) + coalesce(CAST(rev_voice_tm3 * 100 AS BIGINT), 0) + coalesce(CAST(rev_voice_tm4 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_voice_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm4 * 100 AS BIGINT), 0) * -2) * 24) AS DOUBLE) / 2400.0 AS velo_b_window_rev_voice_wm1,
       CAST(((coalesce(CAST(rev_voice_tm4 * 100 AS BIGINT), 0) + coalesce(CAST(rev_voice_tm5 * 100 AS BIGINT), 0) + coalesce(CAST(rev_voice_tm6 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_voice_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm6 * 100 AS BIGINT), 0) * -2) * 12) AS DOUBLE) / 2400.0 AS velo_b_window_rev_voice_wm2,
       CAST(((coalesce(CAST(rev_sms_tm0 * 100 AS BIGINT), 0) + coalesce(CAST(rev_sms_tm1 * 100 AS BIGINT), 0) + coalesce(CAST(rev_sms_tm2 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_sms_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm2 * 100 AS BIGINT), 0) * -2) * 36) AS DOUBLE) / 2400.0 AS velo_b_window_rev_sms_wm0,
       CAST(((coalesce(CAST(rev_sms_tm2 * 100 AS BIGINT), 0) + coalesce(CAST(rev_sms_tm3 * 100 AS BIGINT), 0) + coalesce(CAST(rev_sms_tm4 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_sms_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm4 * 100 AS BIGINT), 0) * -2) * 24) AS DOUBLE) / 2400.0 AS velo_b_window_rev_sms_wm1,
       CAST(((coalesce(CAST(rev_sms_tm4 * 100 AS BIGINT), 0) + coalesce(CAST(rev_sms_tm5 * 100 AS BIGINT), 0) + coalesce(CAST(rev_sms_tm6 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_sms_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm6 * 100 AS BIGINT), 0) * -2) * 12) AS DOUBLE) / 2400.0 AS velo_b_window_rev_sms_wm2,
       CAST(((coalesce(CAST(rev_data_tm0 * 100 AS BIGINT), 0) + coalesce(CAST(rev_data_tm1 * 100 AS BIGINT), 0) + coalesce(CAST(rev_data_tm2 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_data_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm2 * 100 AS BIGINT), 0) * -2) * 36) AS DOUBLE) / 2400.0 AS velo_b_window_rev_data_wm0,
       CAST(((coalesce(CAST(rev_data_tm2 * 100 AS BIGINT), 0) + coalesce(CAST(rev_data_tm3 * 100 AS BIGINT), 0) + coalesce(CAST(rev_data_tm4 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_data_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm4 * 100 AS BIGINT), 0) * -2) * 24) AS DOUBLE) / 2400.0 AS velo_b_window_rev_data_wm1,
       CAST(((coalesce(CAST(rev_data_tm4 * 100 AS BIGINT), 0) + coalesce(CAST(rev_data_tm5 * 100 AS BIGINT), 0) + coalesce(CAST(rev_data_tm6 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_data_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm6 * 100 AS BIGINT), 0) * -2) * 12) AS DOUBLE) / 2400.0 AS velo_b_window_rev_data_wm2,
       CAST(((coalesce(CAST(rev_vas_tm0 * 100 AS BIGINT), 0) + coalesce(CAST(rev_vas_tm1 * 100 AS BIGINT), 0) + coalesce(CAST(rev_vas_tm2 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_vas_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm2 * 100 AS BIGINT), 0) * -2) * 36) AS DOUBLE) / 2400.0 AS velo_b_window_rev_vas_wm0,
       CAST(((coalesce(CAST(rev_vas_tm2 * 100 AS BIGINT), 0) + coalesce(CAST(rev_vas_tm3 * 100 AS BIGINT), 0) + coalesce(CAST(rev_vas_tm4 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_vas_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm4 * 100 AS BIGINT), 0) * -2) * 24) AS DOUBLE) / 2400.0 AS velo_b_window_rev_vas_wm1,
       CAST(((coalesce(CAST(rev_vas_tm4 * 100 AS BIGINT), 0) + coalesce(CAST(rev_vas_tm5 * 100 AS BIGINT), 0) + coalesce(CAST(rev_vas_tm6 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_vas_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm6 * 100 AS BIGINT), 0) * -2) * 12) AS DOUBLE) / 2400.0 AS velo_b_window_rev_vas_wm2,
       CAST(((coalesce(CAST(rev_roaming_tm0 * 100 AS BIGINT), 0) + coalesce(CAST(rev_roaming_tm1 * 100 AS BIGINT), 0) + coalesce(CAST(rev_roaming_tm2 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_roaming_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm2 * 100 AS BIGINT), 0) * -2) * 36) AS DOUBLE) / 2400.0 AS velo_b_window_rev_roaming_wm0,
       CAST(((coalesce(CAST(rev_roaming_tm2 * 100 AS BIGINT), 0) + coalesce(CAST(rev_roaming_tm3 * 100 AS BIGINT), 0) + coalesce(CAST(rev_roaming_tm4 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_roaming_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm4 * 100 AS BIGINT), 0) * -2) * 24) AS DOUBLE) / 2400.0 AS velo_b_window_rev_roaming_wm1,
       CAST(((coalesce(CAST(rev_roaming_tm4 * 100 AS BIGINT), 0) + coalesce(CAST(rev_roaming_tm5 * 100 AS BIGINT), 0) + coalesce(CAST(rev_roaming_tm6 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_roaming_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm6 * 100 AS BIGINT), 0) * -2) * 12) AS DOUBLE) / 2400.0 AS velo_b_window_rev_roaming_wm2,
       CAST(((coalesce(CAST(rev_voice_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm2 * 100 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(rev_voice_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm6 * 100 AS BIGINT), 0) * -2) * -2) AS DOUBLE) / 1600.0 AS accel_m_window_rev_voice,
       CAST(((coalesce(CAST(rev_sms_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm2 * 100 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(rev_sms_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm6 * 100 AS BIGINT), 0) * -2) * -2) AS DOUBLE) / 1600.0 AS accel_m_window_rev_sms,
       CAST(((coalesce(CAST(rev_data_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm2 * 100 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(rev_data_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm6 * 100 AS BIGINT), 0) * -2) * -2) AS DOUBLE) / 1600.0 AS accel_m_window_rev_data,
       CAST(((coalesce(CAST(rev_vas_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm2 * 100 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(rev_vas_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm6 * 100 AS BIGINT), 0) * -2) * -2) AS DOUBLE) / 1600.0 AS accel_m_window_rev_vas,
       CAST(((coalesce(CAST(rev_roaming_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm2 * 100 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(rev_roaming_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm6 * 100 AS BIGINT), 0) * -2) * -2) AS DOUBLE) / 1600.0 AS accel_m_window_rev_roaming,
       CAST((((coalesce(CAST(rev_voice_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm2 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(rev_voice_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm4 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(rev_voice_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm6 * 100 AS BIGINT), 0) * -2)) * 8 - ((coalesce(CAST(rev_voice_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm2 * 100 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(rev_voice_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm6 * 100 AS BIGINT), 0) * -2) * -2) * 12) AS DOUBLE) / 9600.0 AS accel_b_window_rev_voice,
       CAST((((coalesce(CAST(rev_sms_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm2 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(rev_sms_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm4 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(rev_sms_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm6 * 100 AS BIGINT), 0) * -2)) * 8 - ((coalesce(CAST(rev_sms_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm2 * 100 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(rev_sms_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm6 * 100 AS BIGINT), 0) * -2) * -2) * 12) AS DOUBLE) / 9600.0 AS accel_b_window_rev_sms,
       CAST((((coalesce(CAST(rev_data_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm2 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(rev_data_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm4 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(rev_data_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm6 * 100 AS BIGINT), 0) * -2)) * 8 - ((coalesce(CAST(rev_data_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm2 * 100 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(rev_data_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm6 * 100 AS BIGINT), 0) * -2) * -2) * 12) AS DOUBLE) / 9600.0 AS accel_b_window_rev_data,
       CAST((((coalesce(CAST(rev_vas_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm2 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(rev_vas_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm4 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(rev_vas_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm6 * 100 AS BIGINT), 0) * -2)) * 8 - ((coalesce(CAST(rev_vas_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm2 * 100 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(rev_vas_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm6 * 100 AS BIGINT), 0) * -2) * -2) * 12) AS DOUBLE) / 9600.0 AS accel_b_window_rev_vas,
       CAST((((coalesce(CAST(rev_roaming_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm2 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(rev_roaming_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm4 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(rev_roaming_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm6 * 100 AS BIGINT), 0) * -2)) * 8 - ((coalesce(CAST(rev_roaming_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm2 * 100 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(rev_roaming_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm6 * 100 AS BIGINT), 0) * -2) * -2) * 12) AS DOUBLE) / 9600.0 AS accel_b_window_rev_roaming
FROM lags
