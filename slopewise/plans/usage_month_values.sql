-- Summed counted usage per entity, calendar month and measure.
WITH counted AS (
    SELECT DISTINCT analytic_id, register_date, crm_subscription_id, day_id, ingest_ts,
           CASE WHEN isnan(data_mb) THEN NULL ELSE data_mb END AS data_mb,
           CASE WHEN isnan(voice_min) THEN NULL ELSE voice_min END AS voice_min,
           sms_cnt
    FROM (
        SELECT *, max(ingest_ts) OVER (PARTITION BY crm_subscription_id, day_id) AS latest_ingest
        FROM usage_daily
        WHERE day_id IS NOT NULL
    )
    WHERE ingest_ts = latest_ingest
)
SELECT analytic_id, register_date, CAST(date_trunc('month', day_id) AS DATE) AS month_start,
       CAST(sum(CAST(data_mb AS DECIMAL(38,9))) AS DOUBLE) AS data_mb,
       CAST(sum(CAST(voice_min AS DECIMAL(38,9))) AS DOUBLE) AS voice_min,
       sum(sms_cnt) AS sms_cnt
FROM counted
GROUP BY 1, 2, 3
