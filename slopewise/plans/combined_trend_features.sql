-- Revenue and usage monthly trends per entity at the latest month.
WITH rev AS (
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
       [CAST((coalesce(CAST(rev_voice_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm2 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0, CAST((coalesce(CAST(rev_voice_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm4 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0, CAST((coalesce(CAST(rev_voice_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm6 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0] AS velo_m_window_rev_voice,
       [CAST((coalesce(CAST(rev_sms_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm2 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0, CAST((coalesce(CAST(rev_sms_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm4 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0, CAST((coalesce(CAST(rev_sms_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm6 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0] AS velo_m_window_rev_sms,
       [CAST((coalesce(CAST(rev_data_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm2 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0, CAST((coalesce(CAST(rev_data_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm4 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0, CAST((coalesce(CAST(rev_data_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm6 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0] AS velo_m_window_rev_data,
       [CAST((coalesce(CAST(rev_vas_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm2 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0, CAST((coalesce(CAST(rev_vas_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm4 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0, CAST((coalesce(CAST(rev_vas_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm6 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0] AS velo_m_window_rev_vas,
       [CAST((coalesce(CAST(rev_roaming_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm2 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0, CAST((coalesce(CAST(rev_roaming_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm4 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0, CAST((coalesce(CAST(rev_roaming_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm6 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0] AS velo_m_window_rev_roaming,
       [CAST(((coalesce(CAST(rev_voice_tm0 * 100 AS BIGINT), 0) + coalesce(CAST(rev_voice_tm1 * 100 AS BIGINT), 0) + coalesce(CAST(rev_voice_tm2 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_voice_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm2 * 100 AS BIGINT), 0) * -2) * 36) AS DOUBLE) / 2400.0, CAST(((coalesce(CAST(rev_voice_tm2 * 100 AS BIGINT), 0) + coalesce(CAST(rev_voice_tm3 * 100 AS BIGINT), 0) + coalesce(CAST(rev_voice_tm4 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_voice_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm4 * 100 AS BIGINT), 0) * -2) * 24) AS DOUBLE) / 2400.0, CAST(((coalesce(CAST(rev_voice_tm4 * 100 AS BIGINT), 0) + coalesce(CAST(rev_voice_tm5 * 100 AS BIGINT), 0) + coalesce(CAST(rev_voice_tm6 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_voice_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm6 * 100 AS BIGINT), 0) * -2) * 12) AS DOUBLE) / 2400.0] AS velo_b_window_rev_voice,
       [CAST(((coalesce(CAST(rev_sms_tm0 * 100 AS BIGINT), 0) + coalesce(CAST(rev_sms_tm1 * 100 AS BIGINT), 0) + coalesce(CAST(rev_sms_tm2 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_sms_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm2 * 100 AS BIGINT), 0) * -2) * 36) AS DOUBLE) / 2400.0, CAST(((coalesce(CAST(rev_sms_tm2 * 100 AS BIGINT), 0) + coalesce(CAST(rev_sms_tm3 * 100 AS BIGINT), 0) + coalesce(CAST(rev_sms_tm4 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_sms_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm4 * 100 AS BIGINT), 0) * -2) * 24) AS DOUBLE) / 2400.0, CAST(((coalesce(CAST(rev_sms_tm4 * 100 AS BIGINT), 0) + coalesce(CAST(rev_sms_tm5 * 100 AS BIGINT), 0) + coalesce(CAST(rev_sms_tm6 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_sms_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm6 * 100 AS BIGINT), 0) * -2) * 12) AS DOUBLE) / 2400.0] AS velo_b_window_rev_sms,
       [CAST(((coalesce(CAST(rev_data_tm0 * 100 AS BIGINT), 0) + coalesce(CAST(rev_data_tm1 * 100 AS BIGINT), 0) + coalesce(CAST(rev_data_tm2 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_data_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm2 * 100 AS BIGINT), 0) * -2) * 36) AS DOUBLE) / 2400.0, CAST(((coalesce(CAST(rev_data_tm2 * 100 AS BIGINT), 0) + coalesce(CAST(rev_data_tm3 * 100 AS BIGINT), 0) + coalesce(CAST(rev_data_tm4 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_data_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm4 * 100 AS BIGINT), 0) * -2) * 24) AS DOUBLE) / 2400.0, CAST(((coalesce(CAST(rev_data_tm4 * 100 AS BIGINT), 0) + coalesce(CAST(rev_data_tm5 * 100 AS BIGINT), 0) + coalesce(CAST(rev_data_tm6 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_data_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm6 * 100 AS BIGINT), 0) * -2) * 12) AS DOUBLE) / 2400.0] AS velo_b_window_rev_data,
       [CAST(((coalesce(CAST(rev_vas_tm0 * 100 AS BIGINT), 0) + coalesce(CAST(rev_vas_tm1 * 100 AS BIGINT), 0) + coalesce(CAST(rev_vas_tm2 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_vas_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm2 * 100 AS BIGINT), 0) * -2) * 36) AS DOUBLE) / 2400.0, CAST(((coalesce(CAST(rev_vas_tm2 * 100 AS BIGINT), 0) + coalesce(CAST(rev_vas_tm3 * 100 AS BIGINT), 0) + coalesce(CAST(rev_vas_tm4 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_vas_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm4 * 100 AS BIGINT), 0) * -2) * 24) AS DOUBLE) / 2400.0, CAST(((coalesce(CAST(rev_vas_tm4 * 100 AS BIGINT), 0) + coalesce(CAST(rev_vas_tm5 * 100 AS BIGINT), 0) + coalesce(CAST(rev_vas_tm6 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_vas_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm6 * 100 AS BIGINT), 0) * -2) * 12) AS DOUBLE) / 2400.0] AS velo_b_window_rev_vas,
       [CAST(((coalesce(CAST(rev_roaming_tm0 * 100 AS BIGINT), 0) + coalesce(CAST(rev_roaming_tm1 * 100 AS BIGINT), 0) + coalesce(CAST(rev_roaming_tm2 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_roaming_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm2 * 100 AS BIGINT), 0) * -2) * 36) AS DOUBLE) / 2400.0, CAST(((coalesce(CAST(rev_roaming_tm2 * 100 AS BIGINT), 0) + coalesce(CAST(rev_roaming_tm3 * 100 AS BIGINT), 0) + coalesce(CAST(rev_roaming_tm4 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_roaming_tm2 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm4 * 100 AS BIGINT), 0) * -2) * 24) AS DOUBLE) / 2400.0, CAST(((coalesce(CAST(rev_roaming_tm4 * 100 AS BIGINT), 0) + coalesce(CAST(rev_roaming_tm5 * 100 AS BIGINT), 0) + coalesce(CAST(rev_roaming_tm6 * 100 AS BIGINT), 0)) * 8 - (coalesce(CAST(rev_roaming_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm6 * 100 AS BIGINT), 0) * -2) * 12) AS DOUBLE) / 2400.0] AS velo_b_window_rev_roaming,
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
),
use AS (
    WITH counted AS (
    SELECT DISTINCT analytic_id, register_date, crm_subscription_id, day_id, ingest_ts,
           CASE WHEN isnan(data_mb) THEN NULL ELSE data_mb END AS data_mb,
           CASE WHEN isnan(voice_min) THEN NULL ELSE voice_min END AS voice_min,
           sms_cnt, CAST(date_trunc('month', day_id) AS DATE) AS month_start
    FROM (
        SELECT *, max(ingest_ts) OVER (PARTITION BY crm_subscription_id, day_id) AS latest_ingest
        FROM usage_daily
        WHERE day_id IS NOT NULL
    )
    WHERE ingest_ts = latest_ingest
),
anchors AS (
    SELECT 0 AS snapshot, CAST(date_trunc('month', max(day_id)) AS DATE) AS anchor FROM usage_daily
),
lagged AS (
    SELECT c.*, s.snapshot, s.anchor, (year(s.anchor) * 12 + month(s.anchor)) - (year(c.month_start) * 12 + month(c.month_start)) AS lag
    FROM counted c, anchors s
),
lags AS (
    SELECT analytic_id, register_date, snapshot, strftime(anchor, '%Y-%m-%d') AS month_id,
        CAST(sum(CASE WHEN lag = 6 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm6,
        CAST(sum(CASE WHEN lag = 6 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm6,
        sum(CASE WHEN lag = 6 THEN sms_cnt END) AS sms_cnt_tm6,
        CAST(sum(CASE WHEN lag = 5 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm5,
        CAST(sum(CASE WHEN lag = 5 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm5,
        sum(CASE WHEN lag = 5 THEN sms_cnt END) AS sms_cnt_tm5,
        CAST(sum(CASE WHEN lag = 4 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm4,
        CAST(sum(CASE WHEN lag = 4 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm4,
        sum(CASE WHEN lag = 4 THEN sms_cnt END) AS sms_cnt_tm4,
        CAST(sum(CASE WHEN lag = 3 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm3,
        CAST(sum(CASE WHEN lag = 3 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm3,
        sum(CASE WHEN lag = 3 THEN sms_cnt END) AS sms_cnt_tm3,
        CAST(sum(CASE WHEN lag = 2 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm2,
        CAST(sum(CASE WHEN lag = 2 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm2,
        sum(CASE WHEN lag = 2 THEN sms_cnt END) AS sms_cnt_tm2,
        CAST(sum(CASE WHEN lag = 1 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm1,
        CAST(sum(CASE WHEN lag = 1 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm1,
        sum(CASE WHEN lag = 1 THEN sms_cnt END) AS sms_cnt_tm1,
        CAST(sum(CASE WHEN lag = 0 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm0,
        CAST(sum(CASE WHEN lag = 0 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm0,
        sum(CASE WHEN lag = 0 THEN sms_cnt END) AS sms_cnt_tm0
    FROM lagged
    WHERE lag BETWEEN 0 AND 6
    GROUP BY analytic_id, register_date, snapshot, anchor
)
    SELECT analytic_id,
       register_date,
       month_id,
       [((coalesce(CASE WHEN isnan(data_mb_tm0) THEN 0.0 ELSE CAST(data_mb_tm0 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm2) THEN 0.0 ELSE CAST(data_mb_tm2 AS DOUBLE) END, 0.0) * -2)) / 4.0, ((coalesce(CASE WHEN isnan(data_mb_tm2) THEN 0.0 ELSE CAST(data_mb_tm2 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm4) THEN 0.0 ELSE CAST(data_mb_tm4 AS DOUBLE) END, 0.0) * -2)) / 4.0, ((coalesce(CASE WHEN isnan(data_mb_tm4) THEN 0.0 ELSE CAST(data_mb_tm4 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm6) THEN 0.0 ELSE CAST(data_mb_tm6 AS DOUBLE) END, 0.0) * -2)) / 4.0] AS velo_m_window_data_mb,
       [((coalesce(CASE WHEN isnan(voice_min_tm0) THEN 0.0 ELSE CAST(voice_min_tm0 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm2) THEN 0.0 ELSE CAST(voice_min_tm2 AS DOUBLE) END, 0.0) * -2)) / 4.0, ((coalesce(CASE WHEN isnan(voice_min_tm2) THEN 0.0 ELSE CAST(voice_min_tm2 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm4) THEN 0.0 ELSE CAST(voice_min_tm4 AS DOUBLE) END, 0.0) * -2)) / 4.0, ((coalesce(CASE WHEN isnan(voice_min_tm4) THEN 0.0 ELSE CAST(voice_min_tm4 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm6) THEN 0.0 ELSE CAST(voice_min_tm6 AS DOUBLE) END, 0.0) * -2)) / 4.0] AS velo_m_window_voice_min,
       [CAST((coalesce(CAST(sms_cnt_tm0 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm2 AS BIGINT), 0) * -2) AS DOUBLE) / 4.0, CAST((coalesce(CAST(sms_cnt_tm2 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm4 AS BIGINT), 0) * -2) AS DOUBLE) / 4.0, CAST((coalesce(CAST(sms_cnt_tm4 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm6 AS BIGINT), 0) * -2) AS DOUBLE) / 4.0] AS velo_m_window_sms_cnt,
       [(((coalesce(CASE WHEN isnan(data_mb_tm0) THEN 0.0 ELSE CAST(data_mb_tm0 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm1) THEN 0.0 ELSE CAST(data_mb_tm1 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm2) THEN 0.0 ELSE CAST(data_mb_tm2 AS DOUBLE) END, 0.0)) * 8 - (coalesce(CASE WHEN isnan(data_mb_tm0) THEN 0.0 ELSE CAST(data_mb_tm0 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm2) THEN 0.0 ELSE CAST(data_mb_tm2 AS DOUBLE) END, 0.0) * -2) * 36)) / 24.0, (((coalesce(CASE WHEN isnan(data_mb_tm2) THEN 0.0 ELSE CAST(data_mb_tm2 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm3) THEN 0.0 ELSE CAST(data_mb_tm3 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm4) THEN 0.0 ELSE CAST(data_mb_tm4 AS DOUBLE) END, 0.0)) * 8 - (coalesce(CASE WHEN isnan(data_mb_tm2) THEN 0.0 ELSE CAST(data_mb_tm2 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm4) THEN 0.0 ELSE CAST(data_mb_tm4 AS DOUBLE) END, 0.0) * -2) * 24)) / 24.0, (((coalesce(CASE WHEN isnan(data_mb_tm4) THEN 0.0 ELSE CAST(data_mb_tm4 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm5) THEN 0.0 ELSE CAST(data_mb_tm5 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm6) THEN 0.0 ELSE CAST(data_mb_tm6 AS DOUBLE) END, 0.0)) * 8 - (coalesce(CASE WHEN isnan(data_mb_tm4) THEN 0.0 ELSE CAST(data_mb_tm4 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm6) THEN 0.0 ELSE CAST(data_mb_tm6 AS DOUBLE) END, 0.0) * -2) * 12)) / 24.0] AS velo_b_window_data_mb,
       [(((coalesce(CASE WHEN isnan(voice_min_tm0) THEN 0.0 ELSE CAST(voice_min_tm0 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm1) THEN 0.0 ELSE CAST(voice_min_tm1 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm2) THEN 0.0 ELSE CAST(voice_min_tm2 AS DOUBLE) END, 0.0)) * 8 - (coalesce(CASE WHEN isnan(voice_min_tm0) THEN 0.0 ELSE CAST(voice_min_tm0 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm2) THEN 0.0 ELSE CAST(voice_min_tm2 AS DOUBLE) END, 0.0) * -2) * 36)) / 24.0, (((coalesce(CASE WHEN isnan(voice_min_tm2) THEN 0.0 ELSE CAST(voice_min_tm2 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm3) THEN 0.0 ELSE CAST(voice_min_tm3 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm4) THEN 0.0 ELSE CAST(voice_min_tm4 AS DOUBLE) END, 0.0)) * 8 - (coalesce(CASE WHEN isnan(voice_min_tm2) THEN 0.0 ELSE CAST(voice_min_tm2 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm4) THEN 0.0 ELSE CAST(voice_min_tm4 AS DOUBLE) END, 0.0) * -2) * 24)) / 24.0, (((coalesce(CASE WHEN isnan(voice_min_tm4) THEN 0.0 ELSE CAST(voice_min_tm4 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm5) THEN 0.0 ELSE CAST(voice_min_tm5 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm6) THEN 0.0 ELSE CAST(voice_min_tm6 AS DOUBLE) END, 0.0)) * 8 - (coalesce(CASE WHEN isnan(voice_min_tm4) THEN 0.0 ELSE CAST(voice_min_tm4 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm6) THEN 0.0 ELSE CAST(voice_min_tm6 AS DOUBLE) END, 0.0) * -2) * 12)) / 24.0] AS velo_b_window_voice_min,
       [CAST(((coalesce(CAST(sms_cnt_tm0 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm1 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm2 AS BIGINT), 0)) * 8 - (coalesce(CAST(sms_cnt_tm0 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm2 AS BIGINT), 0) * -2) * 36) AS DOUBLE) / 24.0, CAST(((coalesce(CAST(sms_cnt_tm2 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm3 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm4 AS BIGINT), 0)) * 8 - (coalesce(CAST(sms_cnt_tm2 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm4 AS BIGINT), 0) * -2) * 24) AS DOUBLE) / 24.0, CAST(((coalesce(CAST(sms_cnt_tm4 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm5 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm6 AS BIGINT), 0)) * 8 - (coalesce(CAST(sms_cnt_tm4 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm6 AS BIGINT), 0) * -2) * 12) AS DOUBLE) / 24.0] AS velo_b_window_sms_cnt,
       (((coalesce(CASE WHEN isnan(data_mb_tm0) THEN 0.0 ELSE CAST(data_mb_tm0 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm2) THEN 0.0 ELSE CAST(data_mb_tm2 AS DOUBLE) END, 0.0) * -2) * 2 + (coalesce(CASE WHEN isnan(data_mb_tm4) THEN 0.0 ELSE CAST(data_mb_tm4 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm6) THEN 0.0 ELSE CAST(data_mb_tm6 AS DOUBLE) END, 0.0) * -2) * -2)) / 16.0 AS accel_m_window_data_mb,
       (((coalesce(CASE WHEN isnan(voice_min_tm0) THEN 0.0 ELSE CAST(voice_min_tm0 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm2) THEN 0.0 ELSE CAST(voice_min_tm2 AS DOUBLE) END, 0.0) * -2) * 2 + (coalesce(CASE WHEN isnan(voice_min_tm4) THEN 0.0 ELSE CAST(voice_min_tm4 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm6) THEN 0.0 ELSE CAST(voice_min_tm6 AS DOUBLE) END, 0.0) * -2) * -2)) / 16.0 AS accel_m_window_voice_min,
       CAST(((coalesce(CAST(sms_cnt_tm0 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm2 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(sms_cnt_tm4 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm6 AS BIGINT), 0) * -2) * -2) AS DOUBLE) / 16.0 AS accel_m_window_sms_cnt,
       ((((coalesce(CASE WHEN isnan(data_mb_tm0) THEN 0.0 ELSE CAST(data_mb_tm0 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm2) THEN 0.0 ELSE CAST(data_mb_tm2 AS DOUBLE) END, 0.0) * -2) + (coalesce(CASE WHEN isnan(data_mb_tm2) THEN 0.0 ELSE CAST(data_mb_tm2 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm4) THEN 0.0 ELSE CAST(data_mb_tm4 AS DOUBLE) END, 0.0) * -2) + (coalesce(CASE WHEN isnan(data_mb_tm4) THEN 0.0 ELSE CAST(data_mb_tm4 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm6) THEN 0.0 ELSE CAST(data_mb_tm6 AS DOUBLE) END, 0.0) * -2)) * 8 - ((coalesce(CASE WHEN isnan(data_mb_tm0) THEN 0.0 ELSE CAST(data_mb_tm0 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm2) THEN 0.0 ELSE CAST(data_mb_tm2 AS DOUBLE) END, 0.0) * -2) * 2 + (coalesce(CASE WHEN isnan(data_mb_tm4) THEN 0.0 ELSE CAST(data_mb_tm4 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm6) THEN 0.0 ELSE CAST(data_mb_tm6 AS DOUBLE) END, 0.0) * -2) * -2) * 12)) / 96.0 AS accel_b_window_data_mb,
       ((((coalesce(CASE WHEN isnan(voice_min_tm0) THEN 0.0 ELSE CAST(voice_min_tm0 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm2) THEN 0.0 ELSE CAST(voice_min_tm2 AS DOUBLE) END, 0.0) * -2) + (coalesce(CASE WHEN isnan(voice_min_tm2) THEN 0.0 ELSE CAST(voice_min_tm2 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm4) THEN 0.0 ELSE CAST(voice_min_tm4 AS DOUBLE) END, 0.0) * -2) + (coalesce(CASE WHEN isnan(voice_min_tm4) THEN 0.0 ELSE CAST(voice_min_tm4 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm6) THEN 0.0 ELSE CAST(voice_min_tm6 AS DOUBLE) END, 0.0) * -2)) * 8 - ((coalesce(CASE WHEN isnan(voice_min_tm0) THEN 0.0 ELSE CAST(voice_min_tm0 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm2) THEN 0.0 ELSE CAST(voice_min_tm2 AS DOUBLE) END, 0.0) * -2) * 2 + (coalesce(CASE WHEN isnan(voice_min_tm4) THEN 0.0 ELSE CAST(voice_min_tm4 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm6) THEN 0.0 ELSE CAST(voice_min_tm6 AS DOUBLE) END, 0.0) * -2) * -2) * 12)) / 96.0 AS accel_b_window_voice_min,
       CAST((((coalesce(CAST(sms_cnt_tm0 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm2 AS BIGINT), 0) * -2) + (coalesce(CAST(sms_cnt_tm2 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm4 AS BIGINT), 0) * -2) + (coalesce(CAST(sms_cnt_tm4 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm6 AS BIGINT), 0) * -2)) * 8 - ((coalesce(CAST(sms_cnt_tm0 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm2 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(sms_cnt_tm4 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm6 AS BIGINT), 0) * -2) * -2) * 12) AS DOUBLE) / 96.0 AS accel_b_window_sms_cnt
    FROM lags
)
SELECT coalesce(rev.analytic_id, use.analytic_id) AS analytic_id,
       coalesce(rev.register_date, use.register_date) AS register_date,
       coalesce(rev.month_id, use.month_id) AS month_id,
       rev.velo_m_window_rev_voice,
       rev.velo_m_window_rev_sms,
       rev.velo_m_window_rev_data,
       rev.velo_m_window_rev_vas,
       rev.velo_m_window_rev_roaming,
       rev.velo_b_window_rev_voice,
       rev.velo_b_window_rev_sms,
       rev.velo_b_window_rev_data,
       rev.velo_b_window_rev_vas,
       rev.velo_b_window_rev_roaming,
       rev.accel_m_window_rev_voice,
       rev.accel_m_window_rev_sms,
       rev.accel_m_window_rev_data,
       rev.accel_m_window_rev_vas,
       rev.accel_m_window_rev_roaming,
       rev.accel_b_window_rev_voice,
       rev.accel_b_window_rev_sms,
       rev.accel_b_window_rev_data,
       rev.accel_b_window_rev_vas,
       rev.accel_b_window_rev_roaming,
       use.velo_m_window_data_mb,
       use.velo_m_window_voice_min,
       use.velo_m_window_sms_cnt,
       use.velo_b_window_data_mb,
       use.velo_b_window_voice_min,
       use.velo_b_window_sms_cnt,
       use.accel_m_window_data_mb,
       use.accel_m_window_voice_min,
       use.accel_m_window_sms_cnt,
       use.accel_b_window_data_mb,
       use.accel_b_window_voice_min,
       use.accel_b_window_sms_cnt
FROM rev FULL OUTER JOIN use
  ON rev.analytic_id = use.analytic_id AND rev.register_date IS NOT DISTINCT FROM use.register_date
 AND rev.month_id = use.month_id
