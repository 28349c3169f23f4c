-- Entity usage per day for 2024-06-24 to 2024-06-30, one column per day and measure.
WITH counted AS (
    SELECT DISTINCT analytic_id, register_date, crm_subscription_id, day_id, ingest_ts,
           CASE WHEN isnan(data_mb) THEN NULL ELSE data_mb END AS data_mb,
           CASE WHEN isnan(voice_min) THEN NULL ELSE voice_min END AS voice_min,
           sms_cnt
    FROM (
        SELECT *, max(ingest_ts) OVER (PARTITION BY crm_subscription_id, day_id) AS latest_ingest
        FROM usage_daily
        WHERE day_id BETWEEN DATE '2024-06-24' AND DATE '2024-06-30'
    )
    WHERE ingest_ts = latest_ingest
)
SELECT analytic_id, register_date,
      
CAST(sum(CASE WHEN day_id = DATE '2024-06-24' THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_20240624,
       CAST(sum(CASE WHEN day_id = DATE '2024-06-24' THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_20240624,
       sum(CASE WHEN day_id = DATE '2024-06-24' THEN sms_cnt END) AS sms_cnt_20240624,
       CAST(sum(CASE WHEN day_id = DATE '2024-06-25' THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_20240625,
       CAST(sum(CASE WHEN day_id = DATE '2024-06-25' THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_20240625,
       sum(CASE WHEN day_id = DATE '2024-06-25' THEN sms_cnt END) AS sms_cnt_20240625,
       CAST(sum(CASE WHEN day_id = DATE '2024-06-26' THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_20240626,
       CAST(sum(CASE WHEN day_id = DATE '2024-06-26' THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_20240626,
       sum(CASE WHEN day_id = DATE '2024-06-26' THEN sms_cnt END) AS sms_cnt_20240626,
       CAST(sum(CASE WHEN day_id = DATE '2024-06-27' THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_20240627,
       CAST(sum(CASE WHEN day_id = DATE '2024-06-27' THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_20240627,
       sum(CASE WHEN day_id = DATE '2024-06-27' THEN sms_cnt END) AS sms_cnt_20240627,
       CAST(sum(CASE WHEN day_id = DATE '2024-06-28' THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_20240628,
       CAST(sum(CASE WHEN day_id = DATE '2024-06-28' THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_20240628,
       sum(CASE WHEN day_id = DATE '2024-06-28' THEN sms_cnt END) AS sms_cnt_20240628,
       CAST(sum(CASE WHEN day_id = DATE '2024-06-29' THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_20240629,
       CAST(sum(CASE WHEN day_id = DATE '2024-06-29' THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_20240629,
       sum(CASE WHEN day_id = DATE '2024-06-29' THEN sms_cnt END) AS sms_cnt_20240629,
       CAST(sum(CASE WHEN day_id = DATE '2024-06-30' THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_20240630,
       CAST(sum(CASE WHEN day_id = DATE '2024-06-30' THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_20240630,
       sum(CASE WHEN day_id = DATE '2024-06-30' THEN sms_cnt END) AS sms_cnt_20240630
FROM counted
GROUP BY analytic_id, register_date
