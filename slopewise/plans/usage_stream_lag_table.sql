-- Seven-day usage lag table at the latest day.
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
),
anchors AS (
    SELECT i AS snapshot, CAST(a0 - to_months(i) AS DATE) AS anchor
    FROM (SELECT max(day_id) AS a0 FROM usage_daily), range(0, 1) t(i)
),
lagged AS (
    SELECT c.*, s.snapshot, s.anchor, date_diff('day', c.day_id, s.anchor) AS lag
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
       CAST(data_mb_tm6 AS DOUBLE) AS data_mb_tm6,
       CAST(voice_min_tm6 AS DOUBLE) AS voice_min_tm6,
       CAST(sms_cnt_tm6 AS BIGINT) AS sms_cnt_tm6,
       CAST(data_mb_tm5 AS DOUBLE) AS data_mb_tm5,
       CAST(voice_min_tm5 AS DOUBLE) AS voice_min_tm5,
       CAST(sms_cnt_tm5 AS BIGINT) AS sms_cnt_tm5,
       CAST(data_mb_tm4 AS DOUBLE) AS data_mb_tm4,
       CAST(voice_min_tm4 AS DOUBLE) AS voice_min_tm4,
       CAST(sms_cnt_tm4 AS BIGINT) AS sms_cnt_tm4,
       CAST(data_mb_tm3 AS DOUBLE) AS data_mb_tm3,
       CAST(voice_min_tm3 AS DOUBLE) AS voice_min_tm3,
       CAST(sms_cnt_tm3 AS BIGINT) AS sms_cnt_tm3,
       CAST(data_mb_tm2 AS DOUBLE) AS data_mb_tm2,
       CAST(voice_min_tm2 AS DOUBLE) AS voice_min_tm2,
       CAST(sms_cnt_tm2 AS BIGINT) AS sms_cnt_tm2,
       CAST(data_mb_tm1 AS DOUBLE) AS data_mb_tm1,
       CAST(voice_min_tm1 AS DOUBLE) AS voice_min_tm1,
       CAST(sms_cnt_tm1 AS BIGINT) AS sms_cnt_tm1,
       CAST(data_mb_tm0 AS DOUBLE) AS data_mb_tm0,
       CAST(voice_min_tm0 AS DOUBLE) AS voice_min_tm0,
       CAST(sms_cnt_tm0 AS BIGINT) AS sms_cnt_tm0
FROM lags
