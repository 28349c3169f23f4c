-- Usage trends where each snapshot sees only rows ingested by noon UTC after its anchor.
WITH anchors AS (
    SELECT i AS snapshot, CAST(a0 - to_months(i) AS DATE) AS anchor
    FROM (SELECT max(day_id) AS a0 FROM usage_daily), range(0, 4) t(i)
),
visible AS (
    SELECT u.*, s.snapshot, s.anchor, date_diff('day', u.day_id, s.anchor) AS lag
    FROM usage_daily u, anchors s
    WHERE u.day_id IS NOT NULL
      AND u.ingest_ts < CAST(s.anchor + INTERVAL 1 DAY + INTERVAL 12 HOUR AS TIMESTAMP) AT TIME ZONE 'UTC'
      AND date_diff('day', u.day_id, s.anchor) BETWEEN 0 AND 6
),
counted AS (
    SELECT DISTINCT analytic_id, register_date, crm_subscription_id, day_id, ingest_ts, snapshot, anchor, lag,
           CASE WHEN isnan(data_mb) THEN NULL ELSE data_mb END AS data_mb,
           CASE WHEN isnan(voice_min) THEN NULL ELSE voice_min END AS voice_min,
           sms_cnt
    FROM (
        SELECT *, max(ingest_ts) OVER (PARTITION BY snapshot, crm_subscription_id, day_id) AS latest_ingest
        FROM visible
    )
    WHERE ingest_ts = latest_ingest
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
    FROM counted
    GROUP BY analytic_id, register_date, snapshot, anchor
)
SELECT analytic_id,
       register_date,
       month_id,
       ((coalesce(CASE WHEN isnan(data_mb_tm0) THEN 0.0 ELSE CAST(data_mb_tm0 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm2) THEN 0.0 ELSE CAST(data_mb_tm2 AS DOUBLE) END, 0.0) * -2)) / 4.0 AS velo_m_window_data_mb_wm0,
       ((coalesce(CASE WHEN isnan(data_mb_tm2) THEN 0.0 ELSE CAST(data_mb_tm2 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm4) THEN 0.0 ELSE CAST(data_mb_tm4 AS DOUBLE) END, 0.0) * -2)) / 4.0 AS velo_m_window_data_mb_wm1,
       ((coalesce(CASE WHEN isnan(data_mb_tm4) THEN 0.0 ELSE CAST(data_mb_tm4 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm6) THEN 0.0 ELSE CAST(data_mb_tm6 AS DOUBLE) END, 0.0) * -2)) / 4.0 AS velo_m_window_data_mb_wm2,
       ((coalesce(CASE WHEN isnan(voice_min_tm0) THEN 0.0 ELSE CAST(voice_min_tm0 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm2) THEN 0.0 ELSE CAST(voice_min_tm2 AS DOUBLE) END, 0.0) * -2)) / 4.0 AS velo_m_window_voice_min_wm0,
       ((coalesce(CASE WHEN isnan(voice_min_tm2) THEN 0.0 ELSE CAST(voice_min_tm2 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm4) THEN 0.0 ELSE CAST(voice_min_tm4 AS DOUBLE) END, 0.0) * -2)) / 4.0 AS velo_m_window_voice_min_wm1,
       ((coalesce(CASE WHEN isnan(voice_min_tm4) THEN 0.0 ELSE CAST(voice_min_tm4 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm6) THEN 0.0 ELSE CAST(voice_min_tm6 AS DOUBLE) END, 0.0) * -2)) / 4.0 AS velo_m_window_voice_min_wm2,
       CAST((coalesce(CAST(sms_cnt_tm0 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm2 AS BIGINT), 0) * -2) AS DOUBLE) / 4.0 AS velo_m_window_sms_cnt_wm0,
       CAST((coalesce(CAST(sms_cnt_tm2 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm4 AS BIGINT), 0) * -2) AS DOUBLE) / 4.0 AS velo_m_window_sms_cnt_wm1,
       CAST((coalesce(CAST(sms_cnt_tm4 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm6 AS BIGINT), 0) * -2) AS DOUBLE) / 4.0 AS velo_m_window_sms_cnt_wm2,
       (((coalesce(CASE WHEN isnan(data_mb_tm0) THEN 0.0 ELSE CAST(data_mb_tm0 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm1) THEN 0.0 ELSE CAST(data_mb_tm1 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm2) THEN 0.0 ELSE CAST(data_mb_tm2 AS DOUBLE) END, 0.0)) * 8 - (coalesce(CASE WHEN isnan(data_mb_tm0) THEN 0.0 ELSE CAST(data_mb_tm0 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm2) THEN 0.0 ELSE CAST(data_mb_tm2 AS DOUBLE) END, 0.0) * -2) * 36)) / 24.0 AS velo_b_window_data_mb_wm0,
       (((coalesce(CASE WHEN isnan(data_mb_tm2) THEN 0.0 ELSE CAST(data_mb_tm2 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm3) THEN 0.0 ELSE CAST(data_mb_tm3 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm4) THEN 0.0 ELSE CAST(data_mb_tm4 AS DOUBLE) END, 0.0)) * 8 - (coalesce(CASE WHEN isnan(data_mb_tm2) THEN 0.0 ELSE CAST(data_mb_tm2 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm4) THEN 0.0 ELSE CAST(data_mb_tm4 AS DOUBLE) END, 0.0) * -2) * 24)) / 24.0 AS velo_b_window_data_mb_wm1,
       (((coalesce(CASE WHEN isnan(data_mb_tm4) THEN 0.0 ELSE CAST(data_mb_tm4 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm5) THEN 0.0 ELSE CAST(data_mb_tm5 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm6) THEN 0.0 ELSE CAST(data_mb_tm6 AS DOUBLE) END, 0.0)) * 8 - (coalesce(CASE WHEN isnan(data_mb_tm4) THEN 0.0 ELSE CAST(data_mb_tm4 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm6) THEN 0.0 ELSE CAST(data_mb_tm6 AS DOUBLE) END, 0.0) * -2) * 12)) / 24.0 AS velo_b_window_data_mb_wm2,
       (((coalesce(CASE WHEN isnan(voice_min_tm0) THEN 0.0 ELSE CAST(voice_min_tm0 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm1) THEN 0.0 ELSE CAST(voice_min_tm1 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm2) THEN 0.0 ELSE CAST(voice_min_tm2 AS DOUBLE) END, 0.0)) * 8 - (coalesce(CASE WHEN isnan(voice_min_tm0) THEN 0.0 ELSE CAST(voice_min_tm0 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm2) THEN 0.0 ELSE CAST(voice_min_tm2 AS DOUBLE) END, 0.0) * -2) * 36)) / 24.0 AS velo_b_window_voice_min_wm0,
       (((coalesce(CASE WHEN isnan(voice_min_tm2) THEN 0.0 ELSE CAST(voice_min_tm2 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm3) THEN 0.0 ELSE CAST(voice_min_tm3 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm4) THEN 0.0 ELSE CAST(voice_min_tm4 AS DOUBLE) END, 0.0)) * 8 - (coalesce(CASE WHEN isnan(voice_min_tm2) THEN 0.0 ELSE CAST(voice_min_tm2 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm4) THEN 0.0 ELSE CAST(voice_min_tm4 AS DOUBLE) END, 0.0) * -2) * 24)) / 24.0 AS velo_b_window_voice_min_wm1,
       (((coalesce(CASE WHEN isnan(voice_min_tm4) THEN 0.0 ELSE CAST(voice_min_tm4 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm5) THEN 0.0 ELSE CAST(voice_min_tm5 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm6) THEN 0.0 ELSE CAST(voice_min_tm6 AS DOUBLE) END, 0.0)) * 8 - (coalesce(CASE WHEN isnan(voice_min_tm4) THEN 0.0 ELSE CAST(voice_min_tm4 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm6) THEN 0.0 ELSE CAST(voice_min_tm6 AS DOUBLE) END, 0.0) * -2) * 12)) / 24.0 AS velo_b_window_voice_min_wm2,
       CAST(((coalesce(CAST(sms_cnt_tm0 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm1 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm2 AS BIGINT), 0)) * 8 - (coalesce(CAST(sms_cnt_tm0 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm2 AS BIGINT), 0) * -2) * 36) AS DOUBLE) / 24.0 AS velo_b_window_sms_cnt_wm0,
       CAST(((coalesce(CAST(sms_cnt_tm2 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm3 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm4 AS BIGINT), 0)) * 8 - (coalesce(CAST(sms_cnt_tm2 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm4 AS BIGINT), 0) * -2) * 24) AS DOUBLE) / 24.0 AS velo_b_window_sms_cnt_wm1,
       CAST(((coalesce(CAST(sms_cnt_tm4 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm5 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm6 AS BIGINT), 0)) * 8 - (coalesce(CAST(sms_cnt_tm4 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm6 AS BIGINT), 0) * -2) * 12) AS DOUBLE) / 24.0 AS velo_b_window_sms_cnt_wm2,
       (((coalesce(CASE WHEN isnan(data_mb_tm0) THEN 0.0 ELSE CAST(data_mb_tm0 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm2) THEN 0.0 ELSE CAST(data_mb_tm2 AS DOUBLE) END, 0.0) * -2) * 2 + (coalesce(CASE WHEN isnan(data_mb_tm4) THEN 0.0 ELSE CAST(data_mb_tm4 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm6) THEN 0.0 ELSE CAST(data_mb_tm6 AS DOUBLE) END, 0.0) * -2) * -2)) / 16.0 AS accel_m_window_data_mb,
       (((coalesce(CASE WHEN isnan(voice_min_tm0) THEN 0.0 ELSE CAST(voice_min_tm0 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm2) THEN 0.0 ELSE CAST(voice_min_tm2 AS DOUBLE) END, 0.0) * -2) * 2 + (coalesce(CASE WHEN isnan(voice_min_tm4) THEN 0.0 ELSE CAST(voice_min_tm4 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm6) THEN 0.0 ELSE CAST(voice_min_tm6 AS DOUBLE) END, 0.0) * -2) * -2)) / 16.0 AS accel_m_window_voice_min,
       CAST(((coalesce(CAST(sms_cnt_tm0 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm2 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(sms_cnt_tm4 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm6 AS BIGINT), 0) * -2) * -2) AS DOUBLE) / 16.0 AS accel_m_window_sms_cnt,
       ((((coalesce(CASE WHEN isnan(data_mb_tm0) THEN 0.0 ELSE CAST(data_mb_tm0 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm2) THEN 0.0 ELSE CAST(data_mb_tm2 AS DOUBLE) END, 0.0) * -2) + (coalesce(CASE WHEN isnan(data_mb_tm2) THEN 0.0 ELSE CAST(data_mb_tm2 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm4) THEN 0.0 ELSE CAST(data_mb_tm4 AS DOUBLE) END, 0.0) * -2) + (coalesce(CASE WHEN isnan(data_mb_tm4) THEN 0.0 ELSE CAST(data_mb_tm4 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm6) THEN 0.0 ELSE CAST(data_mb_tm6 AS DOUBLE) END, 0.0) * -2)) * 8 - ((coalesce(CASE WHEN isnan(data_mb_tm0) THEN 0.0 ELSE CAST(data_mb_tm0 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm2) THEN 0.0 ELSE CAST(data_mb_tm2 AS DOUBLE) END, 0.0) * -2) * 2 + (coalesce(CASE WHEN isnan(data_mb_tm4) THEN 0.0 ELSE CAST(data_mb_tm4 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm6) THEN 0.0 ELSE CAST(data_mb_tm6 AS DOUBLE) END, 0.0) * -2) * -2) * 12)) / 96.0 AS accel_b_window_data_mb,
       ((((coalesce(CASE WHEN isnan(voice_min_tm0) THEN 0.0 ELSE CAST(voice_min_tm0 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm2) THEN 0.0 ELSE CAST(voice_min_tm2 AS DOUBLE) END, 0.0) * -2) + (coalesce(CASE WHEN isnan(voice_min_tm2) THEN 0.0 ELSE CAST(voice_min_tm2 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm4) THEN 0.0 ELSE CAST(voice_min_tm4 AS DOUBLE) END, 0.0) * -2) + (coalesce(CASE WHEN isnan(voice_min_tm4) THEN 0.0 ELSE CAST(voice_min_tm4 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm6) THEN 0.0 ELSE CAST(voice_min_tm6 AS DOUBLE) END, 0.0) * -2)) * 8 - ((coalesce(CASE WHEN isnan(voice_min_tm0) THEN 0.0 ELSE CAST(voice_min_tm0 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm2) THEN 0.0 ELSE CAST(voice_min_tm2 AS DOUBLE) END, 0.0) * -2) * 2 + (coalesce(CASE WHEN isnan(voice_min_tm4) THEN 0.0 ELSE CAST(voice_min_tm4 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm6) THEN 0.0 ELSE CAST(voice_min_tm6 AS DOUBLE) END, 0.0) * -2) * -2) * 12)) / 96.0 AS accel_b_window_voice_min,
       CAST((((coalesce(CAST(sms_cnt_tm0 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm2 AS BIGINT), 0) * -2) + (coalesce(CAST(sms_cnt_tm2 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm4 AS BIGINT), 0) * -2) + (coalesce(CAST(sms_cnt_tm4 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm6 AS BIGINT), 0) * -2)) * 8 - ((coalesce(CAST(sms_cnt_tm0 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm2 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(sms_cnt_tm4 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm6 AS BIGINT), 0) * -2) * -2) * 12) AS DOUBLE) / 96.0 AS accel_b_window_sms_cnt
FROM lags
