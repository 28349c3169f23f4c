-- One current row per subscription and day: the latest ingest, NaN data_mb as NULL.
SELECT analytic_id, register_date, crm_subscription_id, day_id,
       CASE WHEN isnan(data_mb) THEN NULL ELSE data_mb END AS data_mb,
       voice_min, sms_cnt, rat, device_model, ingest_ts
FROM (
    SELECT *, row_number() OVER (PARTITION BY crm_subscription_id, day_id ORDER BY ingest_ts DESC) AS rn
    FROM usage_daily
    WHERE day_id IS NOT NULL
)
WHERE rn = 1
