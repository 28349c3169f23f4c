-- Revenue trends over twelve months in four quarterly windows.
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
    FROM (SELECT CAST(date_trunc('month', max(month_id)) AS DATE) AS a0 FROM revenue_monthly), range(0, 1) t(i)
),
lagged AS (
    SELECT c.*, s.snapshot, s.anchor, (year(s.anchor) * 12 + month(s.anchor)) - (year(c.month_start) * 12 + month(c.month_start)) AS lag
    FROM counted c, anchors s
),
lags AS (
    SELECT analytic_id, register_date, snapshot, strftime(anchor, '%Y-%m-%d') AS month_id,
        sum(CASE WHEN lag = 11 THEN rev_voice END) AS rev_voice_tm11,
        sum(CASE WHEN lag = 11 THEN rev_sms END) AS rev_sms_tm11,
        sum(CASE WHEN lag = 11 THEN rev_data END) AS rev_data_tm11,
        sum(CASE WHEN lag = 11 THEN rev_vas END) AS rev_vas_tm11,
        sum(CASE WHEN lag = 11 THEN rev_roaming END) AS rev_roaming_tm11,
        sum(CASE WHEN lag = 10 THEN rev_voice END) AS rev_voice_tm10,
        sum(CASE WHEN lag = 10 THEN rev_sms END) AS rev_sms_tm10,
        sum(CASE WHEN lag = 10 THEN rev_data END) AS rev_data_tm10,
        sum(CASE WHEN lag = 10 THEN rev_vas END) AS rev_vas_tm10,
        sum(CASE WHEN lag = 10 THEN rev_roaming END) AS rev_roaming_tm10,
        sum(CASE WHEN lag = 9 THEN rev_voice END) AS rev_voice_tm9,
        sum(CASE WHEN lag = 9 THEN rev_sms END) AS rev_sms_tm9,
        sum(CASE WHEN lag = 9 THEN rev_data END) AS rev_data_tm9,
        sum(CASE WHEN lag = 9 THEN rev_vas END) AS rev_vas_tm9,
        sum(CASE WHEN lag = 9 THEN rev_roaming END) AS rev_roaming_tm9,
        sum(CASE WHEN lag = 8 THEN rev_voice END) AS rev_voice_tm8,
        sum(CASE WHEN lag = 8 THEN rev_sms END) AS rev_sms_tm8,
        sum(CASE WHEN lag = 8 THEN rev_data END) AS rev_data_tm8,
        sum(CASE WHEN lag = 8 THEN rev_vas END) AS rev_vas_tm8,
        sum(CASE WHEN lag = 8 THEN rev_roaming END) AS rev_roaming_tm8,
        sum(CASE WHEN lag = 7 THEN rev_voice END) AS rev_voice_tm7,
        sum(CASE WHEN lag = 7 THEN rev_sms END) AS rev_sms_tm7,
        sum(CASE WHEN lag = 7 THEN rev_data END) AS rev_data_tm7,
        sum(CASE WHEN lag = 7 THEN rev_vas END) AS rev_vas_tm7,
        sum(CASE WHEN lag = 7 THEN rev_roaming END) AS rev_roaming_tm7,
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
    WHERE lag BETWEEN 0 AND 11
    GROUP BY analytic_id, register_date, snapshot, anchor
)
SELECT analytic_id,
       register_date,
       month_id,
       CAST((coalesce(CAST(rev_voice_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm2 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_voice_wm0,
       CAST((coalesce(CAST(rev_voice_tm3 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm5 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_voice_wm1,
       CAST((coalesce(CAST(rev_voice_tm6 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm8 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_voice_wm2,
       CAST((coalesce(CAST(rev_voice_tm9 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm11 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_voice_wm3,
       CAST((coalesce(CAST(rev_sms_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm2 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_sms_wm0,
       CAST((coalesce(CAST(rev_sms_tm3 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm5 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_sms_wm1,
       CAST((coalesce(CAST(rev_sms_tm6 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm8 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_sms_wm2,
       CAST((coalesce(CAST(rev_sms_tm9 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm11 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_sms_wm3,
       CAST((coalesce(CAST(rev_data_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm2 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_data_wm0,
       CAST((coalesce(CAST(rev_data_tm3 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm5 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_data_wm1,
       CAST((coalesce(CAST(rev_data_tm6 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm8 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_data_wm2,
       CAST((coalesce(CAST(rev_data_tm9 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm11 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_data_wm3,
       CAST((coalesce(CAST(rev_vas_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm2 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_vas_wm0,
       CAST((coalesce(CAST(rev_vas_tm3 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm5 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_vas_wm1,
       CAST((coalesce(CAST(rev_vas_tm6 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm8 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_vas_wm2,
       CAST((coalesce(CAST(rev_vas_tm9 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm11 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_vas_wm3,
       CAST((coalesce(CAST(rev_roaming_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm2 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_roaming_wm0,
       CAST((coalesce(CAST(rev_roaming_tm3 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm5 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_roaming_wm1,
       CAST((coalesce(CAST(rev_roaming_tm6 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm8 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_roaming_wm2,
       CAST((coalesce(CAST(rev_roaming_tm9 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm11 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS velo_m_window_rev_roaming_wm3,
       CAST(((coalesce(CAST(rev_voice_tm0 * 100 AS BIGINT), 0) + coalesce(CAST(rev_voice_tm1 * 100 AS BIGINT), 0) + coalesce(CAST(rev_voice_tm2 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_voice_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm2 * 100 AS BIGINT), 0) * -2) * 66) AS DOUBLE) / 2400.0 AS velo_b_window_rev_voice_wm0,
       CAST(((coalesce(CAST(rev_voice_tm3 * 100 AS BIGINT), 0) + coalesce(CAST(rev_voice_tm4 * 100 AS BIGINT), 0) + coalesce(CAST(rev_voice_tm5 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_voice_tm3 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm5 * 100 AS BIGINT), 0) * -2) * 48) AS DOUBLE) / 2400.0 AS velo_b_window_rev_voice_wm1,
       CAST(((coalesce(CAST(rev_voice_tm6 * 100 AS BIGINT), 0) + coalesce(CAST(rev_voice_tm7 * 100 AS BIGINT), 0) + coalesce(CAST(rev_voice_tm8 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_voice_tm6 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm8 * 100 AS BIGINT), 0) * -2) * 30) AS DOUBLE) / 2400.0 AS velo_b_window_rev_voice_wm2,
       CAST(((coalesce(CAST(rev_voice_tm9 * 100 AS BIGINT), 0) + coalesce(CAST(rev_voice_tm10 * 100 AS BIGINT), 0) + coalesce(CAST(rev_voice_tm11 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_voice_tm9 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm11 * 100 AS BIGINT), 0) * -2) * 12) AS DOUBLE) / 2400.0 AS velo_b_window_rev_voice_wm3,
       CAST(((coalesce(CAST(rev_sms_tm0 * 100 AS BIGINT), 0) + coalesce(CAST(rev_sms_tm1 * 100 AS BIGINT), 0) + coalesce(CAST(rev_sms_tm2 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_sms_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm2 * 100 AS BIGINT), 0) * -2) * 66) AS DOUBLE) / 2400.0 AS velo_b_window_rev_sms_wm0,
       CAST(((coalesce(CAST(rev_sms_tm3 * 100 AS BIGINT), 0) + coalesce(CAST(rev_sms_tm4 * 100 AS BIGINT), 0) + coalesce(CAST(rev_sms_tm5 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_sms_tm3 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm5 * 100 AS BIGINT), 0) * -2) * 48) AS DOUBLE) / 2400.0 AS velo_b_window_rev_sms_wm1,
       CAST(((coalesce(CAST(rev_sms_tm6 * 100 AS BIGINT), 0) + coalesce(CAST(rev_sms_tm7 * 100 AS BIGINT), 0) + coalesce(CAST(rev_sms_tm8 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_sms_tm6 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm8 * 100 AS BIGINT), 0) * -2) * 30) AS DOUBLE) / 2400.0 AS velo_b_window_rev_sms_wm2,
       CAST(((coalesce(CAST(rev_sms_tm9 * 100 AS BIGINT), 0) + coalesce(CAST(rev_sms_tm10 * 100 AS BIGINT), 0) + coalesce(CAST(rev_sms_tm11 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_sms_tm9 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm11 * 100 AS BIGINT), 0) * -2) * 12) AS DOUBLE) / 2400.0 AS velo_b_window_rev_sms_wm3,
       CAST(((coalesce(CAST(rev_data_tm0 * 100 AS BIGINT), 0) + coalesce(CAST(rev_data_tm1 * 100 AS BIGINT), 0) + coalesce(CAST(rev_data_tm2 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_data_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm2 * 100 AS BIGINT), 0) * -2) * 66) AS DOUBLE) / 2400.0 AS velo_b_window_rev_data_wm0,
       CAST(((coalesce(CAST(rev_data_tm3 * 100 AS BIGINT), 0) + coalesce(CAST(rev_data_tm4 * 100 AS BIGINT), 0) + coalesce(CAST(rev_data_tm5 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_data_tm3 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm5 * 100 AS BIGINT), 0) * -2) * 48) AS DOUBLE) / 2400.0 AS velo_b_window_rev_data_wm1,
       CAST(((coalesce(CAST(rev_data_tm6 * 100 AS BIGINT), 0) + coalesce(CAST(rev_data_tm7 * 100 AS BIGINT), 0) + coalesce(CAST(rev_data_tm8 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_data_tm6 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm8 * 100 AS BIGINT), 0) * -2) * 30) AS DOUBLE) / 2400.0 AS velo_b_window_rev_data_wm2,
       CAST(((coalesce(CAST(rev_data_tm9 * 100 AS BIGINT), 0) + coalesce(CAST(rev_data_tm10 * 100 AS BIGINT), 0) + coalesce(CAST(rev_data_tm11 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_data_tm9 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm11 * 100 AS BIGINT), 0) * -2) * 12) AS DOUBLE) / 2400.0 AS velo_b_window_rev_data_wm3,
       CAST(((coalesce(CAST(rev_vas_tm0 * 100 AS BIGINT), 0) + coalesce(CAST(rev_vas_tm1 * 100 AS BIGINT), 0) + coalesce(CAST(rev_vas_tm2 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_vas_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm2 * 100 AS BIGINT), 0) * -2) * 66) AS DOUBLE) / 2400.0 AS velo_b_window_rev_vas_wm0,
       CAST(((coalesce(CAST(rev_vas_tm3 * 100 AS BIGINT), 0) + coalesce(CAST(rev_vas_tm4 * 100 AS BIGINT), 0) + coalesce(CAST(rev_vas_tm5 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_vas_tm3 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm5 * 100 AS BIGINT), 0) * -2) * 48) AS DOUBLE) / 2400.0 AS velo_b_window_rev_vas_wm1,
       CAST(((coalesce(CAST(rev_vas_tm6 * 100 AS BIGINT), 0) + coalesce(CAST(rev_vas_tm7 * 100 AS BIGINT), 0) + coalesce(CAST(rev_vas_tm8 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_vas_tm6 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm8 * 100 AS BIGINT), 0) * -2) * 30) AS DOUBLE) / 2400.0 AS velo_b_window_rev_vas_wm2,
       CAST(((coalesce(CAST(rev_vas_tm9 * 100 AS BIGINT), 0) + coalesce(CAST(rev_vas_tm10 * 100 AS BIGINT), 0) + coalesce(CAST(rev_vas_tm11 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_vas_tm9 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm11 * 100 AS BIGINT), 0) * -2) * 12) AS DOUBLE) / 2400.0 AS velo_b_window_rev_vas_wm3,
       CAST(((coalesce(CAST(rev_roaming_tm0 * 100 AS BIGINT), 0) + coalesce(CAST(rev_roaming_tm1 * 100 AS BIGINT), 0) + coalesce(CAST(rev_roaming_tm2 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_roaming_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm2 * 100 AS BIGINT), 0) * -2) * 66) AS DOUBLE) / 2400.0 AS velo_b_window_rev_roaming_wm0,
       CAST(((coalesce(CAST(rev_roaming_tm3 * 100 AS BIGINT), 0) + coalesce(CAST(rev_roaming_tm4 * 100 AS BIGINT), 0) + coalesce(CAST(rev_roaming_tm5 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_roaming_tm3 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm5 * 100 AS BIGINT), 0) * -2) * 48) AS DOUBLE) / 2400.0 AS velo_b_window_rev_roaming_wm1,
       CAST(((coalesce(CAST(rev_roaming_tm6 * 100 AS BIGINT), 0) + coalesce(CAST(rev_roaming_tm7 * 100 AS BIGINT), 0) + coalesce(CAST(rev_roaming_tm8 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_roaming_tm6 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm8 * 100 AS BIGINT), 0) * -2) * 30) AS DOUBLE) / 2400.0 AS velo_b_window_rev_roaming_wm2,
       CAST(((coalesce(CAST(rev_roaming_tm9 * 100 AS BIGINT), 0) + coalesce(CAST(rev_roaming_tm10 * 100 AS BIGINT), 0) + coalesce(CAST(rev_roaming_tm11 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_roaming_tm9 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm11 * 100 AS BIGINT), 0) * -2) * 12) AS DOUBLE) / 2400.0 AS velo_b_window_rev_roaming_wm3,
       CAST(((coalesce(CAST(rev_voice_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm2 * 100 AS BIGINT), 0) * -2) * 3 + (coalesce(CAST(rev_voice_tm3 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm5 * 100 AS BIGINT), 0) * -2) * 1 + (coalesce(CAST(rev_voice_tm6 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm8 * 100 AS BIGINT), 0) * -2) * -1 + (coalesce(CAST(rev_voice_tm9 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm11 * 100 AS BIGINT), 0) * -2) * -3) AS DOUBLE) / 4000.0 AS accel_m_window_rev_voice,
       CAST(((coalesce(CAST(rev_sms_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm2 * 100 AS BIGINT), 0) * -2) * 3 + (coalesce(CAST(rev_sms_tm3 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm5 * 100 AS BIGINT), 0) * -2) * 1 + (coalesce(CAST(rev_sms_tm6 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm8 * 100 AS BIGINT), 0) * -2) * -1 + (coalesce(CAST(rev_sms_tm9 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm11 * 100 AS BIGINT), 0) * -2) * -3) AS DOUBLE) / 4000.0 AS accel_m_window_rev_sms,
       CAST(((coalesce(CAST(rev_data_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm2 * 100 AS BIGINT), 0) * -2) * 3 + (coalesce(CAST(rev_data_tm3 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm5 * 100 AS BIGINT), 0) * -2) * 1 + (coalesce(CAST(rev_data_tm6 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm8 * 100 AS BIGINT), 0) * -2) * -1 + (coalesce(CAST(rev_data_tm9 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm11 * 100 AS BIGINT), 0) * -2) * -3) AS DOUBLE) / 4000.0 AS accel_m_window_rev_data,
       CAST(((coalesce(CAST(rev_vas_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm2 * 100 AS BIGINT), 0) * -2) * 3 + (coalesce(CAST(rev_vas_tm3 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm5 * 100 AS BIGINT), 0) * -2) * 1 + (coalesce(CAST(rev_vas_tm6 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm8 * 100 AS BIGINT), 0) * -2) * -1 + (coalesce(CAST(rev_vas_tm9 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm11 * 100 AS BIGINT), 0) * -2) * -3) AS DOUBLE) / 4000.0 AS accel_m_window_rev_vas,
       CAST(((coalesce(CAST(rev_roaming_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm2 * 100 AS BIGINT), 0) * -2) * 3 + (coalesce(CAST(rev_roaming_tm3 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm5 * 100 AS BIGINT), 0) * -2) * 1 + (coalesce(CAST(rev_roaming_tm6 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm8 * 100 AS BIGINT), 0) * -2) * -1 + (coalesce(CAST(rev_roaming_tm9 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm11 * 100 AS BIGINT), 0) * -2) * -3) AS DOUBLE) / 4000.0 AS accel_m_window_rev_roaming,
       CAST((((coalesce(CAST(rev_voice_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm2 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(rev_voice_tm3 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm5 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(rev_voice_tm6 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm8 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(rev_voice_tm9 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm11 * 100 AS BIGINT), 0) * -2)) * 20 - ((coalesce(CAST(rev_voice_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm2 * 100 AS BIGINT), 0) * -2) * 3 + (coalesce(CAST(rev_voice_tm3 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm5 * 100 AS BIGINT), 0) * -2) * 1 + (coalesce(CAST(rev_voice_tm6 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm8 * 100 AS BIGINT), 0) * -2) * -1 + (coalesce(CAST(rev_voice_tm9 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm11 * 100 AS BIGINT), 0) * -2) * -3) * 20) AS DOUBLE) / 32000.0 AS accel_b_window_rev_voice,
       CAST((((coalesce(CAST(rev_sms_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm2 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(rev_sms_tm3 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm5 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(rev_sms_tm6 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm8 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(rev_sms_tm9 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm11 * 100 AS BIGINT), 0) * -2)) * 20 - ((coalesce(CAST(rev_sms_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm2 * 100 AS BIGINT), 0) * -2) * 3 + (coalesce(CAST(rev_sms_tm3 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm5 * 100 AS BIGINT), 0) * -2) * 1 + (coalesce(CAST(rev_sms_tm6 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm8 * 100 AS BIGINT), 0) * -2) * -1 + (coalesce(CAST(rev_sms_tm9 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm11 * 100 AS BIGINT), 0) * -2) * -3) * 20) AS DOUBLE) / 32000.0 AS accel_b_window_rev_sms,
       CAST((((coalesce(CAST(rev_data_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm2 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(rev_data_tm3 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm5 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(rev_data_tm6 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm8 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(rev_data_tm9 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm11 * 100 AS BIGINT), 0) * -2)) * 20 - ((coalesce(CAST(rev_data_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm2 * 100 AS BIGINT), 0) * -2) * 3 + (coalesce(CAST(rev_data_tm3 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm5 * 100 AS BIGINT), 0) * -2) * 1 + (coalesce(CAST(rev_data_tm6 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm8 * 100 AS BIGINT), 0) * -2) * -1 + (coalesce(CAST(rev_data_tm9 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm11 * 100 AS BIGINT), 0) * -2) * -3) * 20) AS DOUBLE) / 32000.0 AS accel_b_window_rev_data,
       CAST((((coalesce(CAST(rev_vas_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm2 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(rev_vas_tm3 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm5 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(rev_vas_tm6 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm8 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(rev_vas_tm9 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm11 * 100 AS BIGINT), 0) * -2)) * 20 - ((coalesce(CAST(rev_vas_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm2 * 100 AS BIGINT), 0) * -2) * 3 + (coalesce(CAST(rev_vas_tm3 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm5 * 100 AS BIGINT), 0) * -2) * 1 + (coalesce(CAST(rev_vas_tm6 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm8 * 100 AS BIGINT), 0) * -2) * -1 + (coalesce(CAST(rev_vas_tm9 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm11 * 100 AS BIGINT), 0) * -2) * -3) * 20) AS DOUBLE) / 32000.0 AS accel_b_window_rev_vas,
       CAST((((coalesce(CAST(rev_roaming_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm2 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(rev_roaming_tm3 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm5 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(rev_roaming_tm6 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm8 * 100 AS BIGINT), 0) * -2) + (coalesce(CAST(rev_roaming_tm9 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm11 * 100 AS BIGINT), 0) * -2)) * 20 - ((coalesce(CAST(rev_roaming_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm2 * 100 AS BIGINT), 0) * -2) * 3 + (coalesce(CAST(rev_roaming_tm3 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm5 * 100 AS BIGINT), 0) * -2) * 1 + (coalesce(CAST(rev_roaming_tm6 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm8 * 100 AS BIGINT), 0) * -2) * -1 + (coalesce(CAST(rev_roaming_tm9 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm11 * 100 AS BIGINT), 0) * -2) * -3) * 20) AS DOUBLE) / 32000.0 AS accel_b_window_rev_roaming
FROM lags
