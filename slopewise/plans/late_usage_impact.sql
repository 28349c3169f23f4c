-- Entity-day usage values of the last seven days that changed after the scoring cutoff.
WITH a AS (SELECT max(day_id) AS a0 FROM usage_daily),
rows AS (
    SELECT u.analytic_id, u.register_date, u.crm_subscription_id, u.day_id, u.ingest_ts,
           CASE WHEN isnan(u.data_mb) THEN NULL ELSE u.data_mb END AS data_mb,
           CASE WHEN isnan(u.voice_min) THEN NULL ELSE u.voice_min END AS voice_min,
           u.sms_cnt,
           u.ingest_ts < CAST(a.a0 + INTERVAL 1 DAY + INTERVAL 12 HOUR AS TIMESTAMP) AT TIME ZONE 'UTC' AS before_cutoff
    FROM usage_daily u, a
    WHERE u.day_id BETWEEN CAST(a.a0 - INTERVAL 6 DAY AS DATE) AND a.a0
),
flagged AS (
    SELECT DISTINCT analytic_id, register_date, crm_subscription_id, day_id, ingest_ts, data_mb, voice_min, sms_cnt,
           ingest_ts = max(ingest_ts) OVER w AS is_final,
           ingest_ts = max(CASE WHEN before_cutoff THEN ingest_ts END) OVER w AS is_asof
    FROM rows
    WINDOW w AS (PARTITION BY crm_subscription_id, day_id)
),
vals AS (
    SELECT analytic_id, register_date, day_id,
           CAST(sum(CASE WHEN is_asof THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS asof_data_mb,
           CAST(sum(CASE WHEN is_final THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS final_data_mb,
           CAST(sum(CASE WHEN is_asof THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS asof_voice_min,
           CAST(sum(CASE WHEN is_final THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS final_voice_min,
           CAST(sum(CASE WHEN is_asof THEN sms_cnt END) AS DOUBLE) AS asof_sms_cnt,
           CAST(sum(CASE WHEN is_final THEN sms_cnt END) AS DOUBLE) AS final_sms_cnt
    FROM flagged
    WHERE is_final OR is_asof
    GROUP BY analytic_id, register_date, day_id
),
long AS (
    SELECT analytic_id, register_date, day_id, 'data_mb' AS measure, asof_data_mb AS value_asof, final_data_mb AS value_final FROM vals
    UNION ALL
    SELECT analytic_id, register_date, day_id, 'voice_min', asof_voice_min, final_voice_min FROM vals
    UNION ALL
    SELECT analytic_id, register_date, day_id, 'sms_cnt', asof_sms_cnt, final_sms_cnt FROM vals
)
SELECT * FROM long WHERE value_asof IS DISTINCT FROM value_final
