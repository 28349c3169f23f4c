-- Ninety-day usage lag arrays for four anchors a month apart.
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
    FROM (SELECT max(day_id) AS a0 FROM usage_daily), range(0, 4) t(i)
),
lagged AS (
    SELECT c.*, s.snapshot, s.anchor, date_diff('day', c.day_id, s.anchor) AS lag
    FROM counted c, anchors s
),
lags AS (
    SELECT analytic_id, register_date, snapshot, strftime(anchor, '%Y-%m-%d') AS month_id,
        CAST(sum(CASE WHEN lag = 89 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm89,
        CAST(sum(CASE WHEN lag = 89 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm89,
        sum(CASE WHEN lag = 89 THEN sms_cnt END) AS sms_cnt_tm89,
        CAST(sum(CASE WHEN lag = 88 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm88,
        CAST(sum(CASE WHEN lag = 88 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm88,
        sum(CASE WHEN lag = 88 THEN sms_cnt END) AS sms_cnt_tm88,
        CAST(sum(CASE WHEN lag = 87 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm87,
        CAST(sum(CASE WHEN lag = 87 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm87,
        sum(CASE WHEN lag = 87 THEN sms_cnt END) AS sms_cnt_tm87,
        CAST(sum(CASE WHEN lag = 86 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm86,
        CAST(sum(CASE WHEN lag = 86 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm86,
        sum(CASE WHEN lag = 86 THEN sms_cnt END) AS sms_cnt_tm86,
        CAST(sum(CASE WHEN lag = 85 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm85,
        CAST(sum(CASE WHEN lag = 85 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm85,
        sum(CASE WHEN lag = 85 THEN sms_cnt END) AS sms_cnt_tm85,
        CAST(sum(CASE WHEN lag = 84 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm84,
        CAST(sum(CASE WHEN lag = 84 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm84,
        sum(CASE WHEN lag = 84 THEN sms_cnt END) AS sms_cnt_tm84,
        CAST(sum(CASE WHEN lag = 83 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm83,
        CAST(sum(CASE WHEN lag = 83 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm83,
        sum(CASE WHEN lag = 83 THEN sms_cnt END) AS sms_cnt_tm83,
        CAST(sum(CASE WHEN lag = 82 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm82,
        CAST(sum(CASE WHEN lag = 82 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm82,
        sum(CASE WHEN lag = 82 THEN sms_cnt END) AS sms_cnt_tm82,
        CAST(sum(CASE WHEN lag = 81 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm81,
        CAST(sum(CASE WHEN lag = 81 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm81,
        sum(CASE WHEN lag = 81 THEN sms_cnt END) AS sms_cnt_tm81,
        CAST(sum(CASE WHEN lag = 80 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm80,
        CAST(sum(CASE WHEN lag = 80 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm80,
        sum(CASE WHEN lag = 80 THEN sms_cnt END) AS sms_cnt_tm80,
        CAST(sum(CASE WHEN lag = 79 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm79,
        CAST(sum(CASE WHEN lag = 79 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm79,
        sum(CASE WHEN lag = 79 THEN sms_cnt END) AS sms_cnt_tm79,
        CAST(sum(CASE WHEN lag = 78 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm78,
        CAST(sum(CASE WHEN lag = 78 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm78,
        sum(CASE WHEN lag = 78 THEN sms_cnt END) AS sms_cnt_tm78,
        CAST(sum(CASE WHEN lag = 77 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm77,
        CAST(sum(CASE WHEN lag = 77 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm77,
        sum(CASE WHEN lag = 77 THEN sms_cnt END) AS sms_cnt_tm77,
        CAST(sum(CASE WHEN lag = 76 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm76,
        CAST(sum(CASE WHEN lag = 76 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm76,
        sum(CASE WHEN lag = 76 THEN sms_cnt END) AS sms_cnt_tm76,
        CAST(sum(CASE WHEN lag = 75 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm75,
        CAST(sum(CASE WHEN lag = 75 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm75,
        sum(CASE WHEN lag = 75 THEN sms_cnt END) AS sms_cnt_tm75,
        CAST(sum(CASE WHEN lag = 74 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm74,
        CAST(sum(CASE WHEN lag = 74 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm74,
        sum(CASE WHEN lag = 74 THEN sms_cnt END) AS sms_cnt_tm74,
        CAST(sum(CASE WHEN lag = 73 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm73,
        CAST(sum(CASE WHEN lag = 73 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm73,
        sum(CASE WHEN lag = 73 THEN sms_cnt END) AS sms_cnt_tm73,
        CAST(sum(CASE WHEN lag = 72 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm72,
        CAST(sum(CASE WHEN lag = 72 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm72,
        sum(CASE WHEN lag = 72 THEN sms_cnt END) AS sms_cnt_tm72,
        CAST(sum(CASE WHEN lag = 71 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm71,
        CAST(sum(CASE WHEN lag = 71 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm71,
        sum(CASE WHEN lag = 71 THEN sms_cnt END) AS sms_cnt_tm71,
        CAST(sum(CASE WHEN lag = 70 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm70,
        CAST(sum(CASE WHEN lag = 70 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm70,
        sum(CASE WHEN lag = 70 THEN sms_cnt END) AS sms_cnt_tm70,
        CAST(sum(CASE WHEN lag = 69 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm69,
        CAST(sum(CASE WHEN lag = 69 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm69,
        sum(CASE WHEN lag = 69 THEN sms_cnt END) AS sms_cnt_tm69,
        CAST(sum(CASE WHEN lag = 68 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm68,
        CAST(sum(CASE WHEN lag = 68 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm68,
        sum(CASE WHEN lag = 68 THEN sms_cnt END) AS sms_cnt_tm68,
        CAST(sum(CASE WHEN lag = 67 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm67,
        CAST(sum(CASE WHEN lag = 67 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm67,
        sum(CASE WHEN lag = 67 THEN sms_cnt END) AS sms_cnt_tm67,
        CAST(sum(CASE WHEN lag = 66 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm66,
        CAST(sum(CASE WHEN lag = 66 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm66,
        sum(CASE WHEN lag = 66 THEN sms_cnt END) AS sms_cnt_tm66,
        CAST(sum(CASE WHEN lag = 65 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm65,
        CAST(sum(CASE WHEN lag = 65 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm65,
        sum(CASE WHEN lag = 65 THEN sms_cnt END) AS sms_cnt_tm65,
        CAST(sum(CASE WHEN lag = 64 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm64,
        CAST(sum(CASE WHEN lag = 64 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm64,
        sum(CASE WHEN lag = 64 THEN sms_cnt END) AS sms_cnt_tm64,
        CAST(sum(CASE WHEN lag = 63 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm63,
        CAST(sum(CASE WHEN lag = 63 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm63,
        sum(CASE WHEN lag = 63 THEN sms_cnt END) AS sms_cnt_tm63,
        CAST(sum(CASE WHEN lag = 62 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm62,
        CAST(sum(CASE WHEN lag = 62 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm62,
        sum(CASE WHEN lag = 62 THEN sms_cnt END) AS sms_cnt_tm62,
        CAST(sum(CASE WHEN lag = 61 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm61,
        CAST(sum(CASE WHEN lag = 61 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm61,
        sum(CASE WHEN lag = 61 THEN sms_cnt END) AS sms_cnt_tm61,
        CAST(sum(CASE WHEN lag = 60 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm60,
        CAST(sum(CASE WHEN lag = 60 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm60,
        sum(CASE WHEN lag = 60 THEN sms_cnt END) AS sms_cnt_tm60,
        CAST(sum(CASE WHEN lag = 59 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm59,
        CAST(sum(CASE WHEN lag = 59 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm59,
        sum(CASE WHEN lag = 59 THEN sms_cnt END) AS sms_cnt_tm59,
        CAST(sum(CASE WHEN lag = 58 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm58,
        CAST(sum(CASE WHEN lag = 58 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm58,
        sum(CASE WHEN lag = 58 THEN sms_cnt END) AS sms_cnt_tm58,
        CAST(sum(CASE WHEN lag = 57 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm57,
        CAST(sum(CASE WHEN lag = 57 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm57,
        sum(CASE WHEN lag = 57 THEN sms_cnt END) AS sms_cnt_tm57,
        CAST(sum(CASE WHEN lag = 56 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm56,
        CAST(sum(CASE WHEN lag = 56 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm56,
        sum(CASE WHEN lag = 56 THEN sms_cnt END) AS sms_cnt_tm56,
        CAST(sum(CASE WHEN lag = 55 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm55,
        CAST(sum(CASE WHEN lag = 55 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm55,
        sum(CASE WHEN lag = 55 THEN sms_cnt END) AS sms_cnt_tm55,
        CAST(sum(CASE WHEN lag = 54 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm54,
        CAST(sum(CASE WHEN lag = 54 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm54,
        sum(CASE WHEN lag = 54 THEN sms_cnt END) AS sms_cnt_tm54,
        CAST(sum(CASE WHEN lag = 53 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm53,
        CAST(sum(CASE WHEN lag = 53 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm53,
        sum(CASE WHEN lag = 53 THEN sms_cnt END) AS sms_cnt_tm53,
        CAST(sum(CASE WHEN lag = 52 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm52,
        CAST(sum(CASE WHEN lag = 52 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm52,
        sum(CASE WHEN lag = 52 THEN sms_cnt END) AS sms_cnt_tm52,
        CAST(sum(CASE WHEN lag = 51 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm51,
        CAST(sum(CASE WHEN lag = 51 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm51,
        sum(CASE WHEN lag = 51 THEN sms_cnt END) AS sms_cnt_tm51,
        CAST(sum(CASE WHEN lag = 50 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm50,
        CAST(sum(CASE WHEN lag = 50 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm50,
        sum(CASE WHEN lag = 50 THEN sms_cnt END) AS sms_cnt_tm50,
        CAST(sum(CASE WHEN lag = 49 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm49,
        CAST(sum(CASE WHEN lag = 49 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm49,
        sum(CASE WHEN lag = 49 THEN sms_cnt END) AS sms_cnt_tm49,
        CAST(sum(CASE WHEN lag = 48 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm48,
        CAST(sum(CASE WHEN lag = 48 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm48,
        sum(CASE WHEN lag = 48 THEN sms_cnt END) AS sms_cnt_tm48,
        CAST(sum(CASE WHEN lag = 47 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm47,
        CAST(sum(CASE WHEN lag = 47 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm47,
        sum(CASE WHEN lag = 47 THEN sms_cnt END) AS sms_cnt_tm47,
        CAST(sum(CASE WHEN lag = 46 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm46,
        CAST(sum(CASE WHEN lag = 46 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm46,
        sum(CASE WHEN lag = 46 THEN sms_cnt END) AS sms_cnt_tm46,
        CAST(sum(CASE WHEN lag = 45 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm45,
        CAST(sum(CASE WHEN lag = 45 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm45,
        sum(CASE WHEN lag = 45 THEN sms_cnt END) AS sms_cnt_tm45,
        CAST(sum(CASE WHEN lag = 44 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm44,
        CAST(sum(CASE WHEN lag = 44 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm44,
        sum(CASE WHEN lag = 44 THEN sms_cnt END) AS sms_cnt_tm44,
        CAST(sum(CASE WHEN lag = 43 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm43,
        CAST(sum(CASE WHEN lag = 43 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm43,
        sum(CASE WHEN lag = 43 THEN sms_cnt END) AS sms_cnt_tm43,
        CAST(sum(CASE WHEN lag = 42 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm42,
        CAST(sum(CASE WHEN lag = 42 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm42,
        sum(CASE WHEN lag = 42 THEN sms_cnt END) AS sms_cnt_tm42,
        CAST(sum(CASE WHEN lag = 41 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm41,
        CAST(sum(CASE WHEN lag = 41 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm41,
        sum(CASE WHEN lag = 41 THEN sms_cnt END) AS sms_cnt_tm41,
        CAST(sum(CASE WHEN lag = 40 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm40,
        CAST(sum(CASE WHEN lag = 40 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm40,
        sum(CASE WHEN lag = 40 THEN sms_cnt END) AS sms_cnt_tm40,
        CAST(sum(CASE WHEN lag = 39 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm39,
        CAST(sum(CASE WHEN lag = 39 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm39,
        sum(CASE WHEN lag = 39 THEN sms_cnt END) AS sms_cnt_tm39,
        CAST(sum(CASE WHEN lag = 38 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm38,
        CAST(sum(CASE WHEN lag = 38 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm38,
        sum(CASE WHEN lag = 38 THEN sms_cnt END) AS sms_cnt_tm38,
        CAST(sum(CASE WHEN lag = 37 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm37,
        CAST(sum(CASE WHEN lag = 37 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm37,
        sum(CASE WHEN lag = 37 THEN sms_cnt END) AS sms_cnt_tm37,
        CAST(sum(CASE WHEN lag = 36 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm36,
        CAST(sum(CASE WHEN lag = 36 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm36,
        sum(CASE WHEN lag = 36 THEN sms_cnt END) AS sms_cnt_tm36,
        CAST(sum(CASE WHEN lag = 35 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm35,
        CAST(sum(CASE WHEN lag = 35 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm35,
        sum(CASE WHEN lag = 35 THEN sms_cnt END) AS sms_cnt_tm35,
        CAST(sum(CASE WHEN lag = 34 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm34,
        CAST(sum(CASE WHEN lag = 34 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm34,
        sum(CASE WHEN lag = 34 THEN sms_cnt END) AS sms_cnt_tm34,
        CAST(sum(CASE WHEN lag = 33 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm33,
        CAST(sum(CASE WHEN lag = 33 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm33,
        sum(CASE WHEN lag = 33 THEN sms_cnt END) AS sms_cnt_tm33,
        CAST(sum(CASE WHEN lag = 32 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm32,
        CAST(sum(CASE WHEN lag = 32 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm32,
        sum(CASE WHEN lag = 32 THEN sms_cnt END) AS sms_cnt_tm32,
        CAST(sum(CASE WHEN lag = 31 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm31,
        CAST(sum(CASE WHEN lag = 31 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm31,
        sum(CASE WHEN lag = 31 THEN sms_cnt END) AS sms_cnt_tm31,
        CAST(sum(CASE WHEN lag = 30 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm30,
        CAST(sum(CASE WHEN lag = 30 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm30,
        sum(CASE WHEN lag = 30 THEN sms_cnt END) AS sms_cnt_tm30,
        CAST(sum(CASE WHEN lag = 29 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm29,
        CAST(sum(CASE WHEN lag = 29 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm29,
        sum(CASE WHEN lag = 29 THEN sms_cnt END) AS sms_cnt_tm29,
        CAST(sum(CASE WHEN lag = 28 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm28,
        CAST(sum(CASE WHEN lag = 28 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm28,
        sum(CASE WHEN lag = 28 THEN sms_cnt END) AS sms_cnt_tm28,
        CAST(sum(CASE WHEN lag = 27 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm27,
        CAST(sum(CASE WHEN lag = 27 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm27,
        sum(CASE WHEN lag = 27 THEN sms_cnt END) AS sms_cnt_tm27,
        CAST(sum(CASE WHEN lag = 26 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm26,
        CAST(sum(CASE WHEN lag = 26 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm26,
        sum(CASE WHEN lag = 26 THEN sms_cnt END) AS sms_cnt_tm26,
        CAST(sum(CASE WHEN lag = 25 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm25,
        CAST(sum(CASE WHEN lag = 25 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm25,
        sum(CASE WHEN lag = 25 THEN sms_cnt END) AS sms_cnt_tm25,
        CAST(sum(CASE WHEN lag = 24 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm24,
        CAST(sum(CASE WHEN lag = 24 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm24,
        sum(CASE WHEN lag = 24 THEN sms_cnt END) AS sms_cnt_tm24,
        CAST(sum(CASE WHEN lag = 23 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm23,
        CAST(sum(CASE WHEN lag = 23 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm23,
        sum(CASE WHEN lag = 23 THEN sms_cnt END) AS sms_cnt_tm23,
        CAST(sum(CASE WHEN lag = 22 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm22,
        CAST(sum(CASE WHEN lag = 22 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm22,
        sum(CASE WHEN lag = 22 THEN sms_cnt END) AS sms_cnt_tm22,
        CAST(sum(CASE WHEN lag = 21 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm21,
        CAST(sum(CASE WHEN lag = 21 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm21,
        sum(CASE WHEN lag = 21 THEN sms_cnt END) AS sms_cnt_tm21,
        CAST(sum(CASE WHEN lag = 20 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm20,
        CAST(sum(CASE WHEN lag = 20 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm20,
        sum(CASE WHEN lag = 20 THEN sms_cnt END) AS sms_cnt_tm20,
        CAST(sum(CASE WHEN lag = 19 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm19,
        CAST(sum(CASE WHEN lag = 19 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm19,
        sum(CASE WHEN lag = 19 THEN sms_cnt END) AS sms_cnt_tm19,
        CAST(sum(CASE WHEN lag = 18 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm18,
        CAST(sum(CASE WHEN lag = 18 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm18,
        sum(CASE WHEN lag = 18 THEN sms_cnt END) AS sms_cnt_tm18,
        CAST(sum(CASE WHEN lag = 17 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm17,
        CAST(sum(CASE WHEN lag = 17 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm17,
        sum(CASE WHEN lag = 17 THEN sms_cnt END) AS sms_cnt_tm17,
        CAST(sum(CASE WHEN lag = 16 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm16,
        CAST(sum(CASE WHEN lag = 16 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm16,
        sum(CASE WHEN lag = 16 THEN sms_cnt END) AS sms_cnt_tm16,
        CAST(sum(CASE WHEN lag = 15 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm15,
        CAST(sum(CASE WHEN lag = 15 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm15,
        sum(CASE WHEN lag = 15 THEN sms_cnt END) AS sms_cnt_tm15,
        CAST(sum(CASE WHEN lag = 14 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm14,
        CAST(sum(CASE WHEN lag = 14 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm14,
        sum(CASE WHEN lag = 14 THEN sms_cnt END) AS sms_cnt_tm14,
        CAST(sum(CASE WHEN lag = 13 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm13,
        CAST(sum(CASE WHEN lag = 13 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm13,
        sum(CASE WHEN lag = 13 THEN sms_cnt END) AS sms_cnt_tm13,
        CAST(sum(CASE WHEN lag = 12 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm12,
        CAST(sum(CASE WHEN lag = 12 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm12,
        sum(CASE WHEN lag = 12 THEN sms_cnt END) AS sms_cnt_tm12,
        CAST(sum(CASE WHEN lag = 11 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm11,
        CAST(sum(CASE WHEN lag = 11 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm11,
        sum(CASE WHEN lag = 11 THEN sms_cnt END) AS sms_cnt_tm11,
        CAST(sum(CASE WHEN lag = 10 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm10,
        CAST(sum(CASE WHEN lag = 10 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm10,
        sum(CASE WHEN lag = 10 THEN sms_cnt END) AS sms_cnt_tm10,
        CAST(sum(CASE WHEN lag = 9 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm9,
        CAST(sum(CASE WHEN lag = 9 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm9,
        sum(CASE WHEN lag = 9 THEN sms_cnt END) AS sms_cnt_tm9,
        CAST(sum(CASE WHEN lag = 8 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm8,
        CAST(sum(CASE WHEN lag = 8 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm8,
        sum(CASE WHEN lag = 8 THEN sms_cnt END) AS sms_cnt_tm8,
        CAST(sum(CASE WHEN lag = 7 THEN CAST(data_mb AS DECIMAL(38,9)) END) AS DOUBLE) AS data_mb_tm7,
        CAST(sum(CASE WHEN lag = 7 THEN CAST(voice_min AS DECIMAL(38,9)) END) AS DOUBLE) AS voice_min_tm7,
        sum(CASE WHEN lag = 7 THEN sms_cnt END) AS sms_cnt_tm7,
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
    WHERE lag BETWEEN 0 AND 89
    GROUP BY analytic_id, register_date, snapshot, anchor
)
SELECT analytic_id,
       register_date,
       month_id,
       [data_mb_tm89, data_mb_tm88, data_mb_tm87, data_mb_tm86, data_mb_tm85, data_mb_tm84, data_mb_tm83, data_mb_tm82, data_mb_tm81, data_mb_tm80, data_mb_tm79, data_mb_tm78, data_mb_tm77, data_mb_tm76, data_mb_tm75, data_mb_tm74, data_mb_tm73, data_mb_tm72, data_mb_tm71, data_mb_tm70, data_mb_tm69, data_mb_tm68, data_mb_tm67, data_mb_tm66, data_mb_tm65, data_mb_tm64, data_mb_tm63, data_mb_tm62, data_mb_tm61, data_mb_tm60, data_mb_tm59, data_mb_tm58, data_mb_tm57, data_mb_tm56, data_mb_tm55, data_mb_tm54, data_mb_tm53, data_mb_tm52, data_mb_tm51, data_mb_tm50, data_mb_tm49, data_mb_tm48, data_mb_tm47, data_mb_tm46, data_mb_tm45, data_mb_tm44, data_mb_tm43, data_mb_tm42, data_mb_tm41, data_mb_tm40, data_mb_tm39, data_mb_tm38, data_mb_tm37, data_mb_tm36, data_mb_tm35, data_mb_tm34, data_mb_tm33, data_mb_tm32, data_mb_tm31, data_mb_tm30, data_mb_tm29, data_mb_tm28, data_mb_tm27, data_mb_tm26, data_mb_tm25, data_mb_tm24, data_mb_tm23, data_mb_tm22, data_mb_tm21, data_mb_tm20, data_mb_tm19, data_mb_tm18, data_mb_tm17, data_mb_tm16, data_mb_tm15, data_mb_tm14, data_mb_tm13, data_mb_tm12, data_mb_tm11, data_mb_tm10, data_mb_tm9, data_mb_tm8, data_mb_tm7, data_mb_tm6, data_mb_tm5, data_mb_tm4, data_mb_tm3, data_mb_tm2, data_mb_tm1, data_mb_tm0] AS data_mb_lags,
       [voice_min_tm89, voice_min_tm88, voice_min_tm87, voice_min_tm86, voice_min_tm85, voice_min_tm84, voice_min_tm83, voice_min_tm82, voice_min_tm81, voice_min_tm80, voice_min_tm79, voice_min_tm78, voice_min_tm77, voice_min_tm76, voice_min_tm75, voice_min_tm74, voice_min_tm73, voice_min_tm72, voice_min_tm71, voice_min_tm70, voice_min_tm69, voice_min_tm68, voice_min_tm67, voice_min_tm66, voice_min_tm65, voice_min_tm64, voice_min_tm63, voice_min_tm62, voice_min_tm61, voice_min_tm60, voice_min_tm59, voice_min_tm58, voice_min_tm57, voice_min_tm56, voice_min_tm55, voice_min_tm54, voice_min_tm53, voice_min_tm52, voice_min_tm51, voice_min_tm50, voice_min_tm49, voice_min_tm48, voice_min_tm47, voice_min_tm46, voice_min_tm45, voice_min_tm44, voice_min_tm43, voice_min_tm42, voice_min_tm41, voice_min_tm40, voice_min_tm39, voice_min_tm38, voice_min_tm37, voice_min_tm36, voice_min_tm35, voice_min_tm34, voice_min_tm33, voice_min_tm32, voice_min_tm31, voice_min_tm30, voice_min_tm29, voice_min_tm28, voice_min_tm27, voice_min_tm26, voice_min_tm25, voice_min_tm24, voice_min_tm23, voice_min_tm22, voice_min_tm21, voice_min_tm20, voice_min_tm19, voice_min_tm18, voice_min_tm17, voice_min_tm16, voice_min_tm15, voice_min_tm14, voice_min_tm13, voice_min_tm12, voice_min_tm11, voice_min_tm10, voice_min_tm9, voice_min_tm8, voice_min_tm7, voice_min_tm6, voice_min_tm5, voice_min_tm4, voice_min_tm3, voice_min_tm2, voice_min_tm1, voice_min_tm0] AS voice_min_lags,
       [sms_cnt_tm89, sms_cnt_tm88, sms_cnt_tm87, sms_cnt_tm86, sms_cnt_tm85, sms_cnt_tm84, sms_cnt_tm83, sms_cnt_tm82, sms_cnt_tm81, sms_cnt_tm80, sms_cnt_tm79, sms_cnt_tm78, sms_cnt_tm77, sms_cnt_tm76, sms_cnt_tm75, sms_cnt_tm74, sms_cnt_tm73, sms_cnt_tm72, sms_cnt_tm71, sms_cnt_tm70, sms_cnt_tm69, sms_cnt_tm68, sms_cnt_tm67, sms_cnt_tm66, sms_cnt_tm65, sms_cnt_tm64, sms_cnt_tm63, sms_cnt_tm62, sms_cnt_tm61, sms_cnt_tm60, sms_cnt_tm59, sms_cnt_tm58, sms_cnt_tm57, sms_cnt_tm56, sms_cnt_tm55, sms_cnt_tm54, sms_cnt_tm53, sms_cnt_tm52, sms_cnt_tm51, sms_cnt_tm50, sms_cnt_tm49, sms_cnt_tm48, sms_cnt_tm47, sms_cnt_tm46, sms_cnt_tm45, sms_cnt_tm44, sms_cnt_tm43, sms_cnt_tm42, sms_cnt_tm41, sms_cnt_tm40, sms_cnt_tm39, sms_cnt_tm38, sms_cnt_tm37, sms_cnt_tm36, sms_cnt_tm35, sms_cnt_tm34, sms_cnt_tm33, sms_cnt_tm32, sms_cnt_tm31, sms_cnt_tm30, sms_cnt_tm29, sms_cnt_tm28, sms_cnt_tm27, sms_cnt_tm26, sms_cnt_tm25, sms_cnt_tm24, sms_cnt_tm23, sms_cnt_tm22, sms_cnt_tm21, sms_cnt_tm20, sms_cnt_tm19, sms_cnt_tm18, sms_cnt_tm17, sms_cnt_tm16, sms_cnt_tm15, sms_cnt_tm14, sms_cnt_tm13, sms_cnt_tm12, sms_cnt_tm11, sms_cnt_tm10, sms_cnt_tm9, sms_cnt_tm8, sms_cnt_tm7, sms_cnt_tm6, sms_cnt_tm5, sms_cnt_tm4, sms_cnt_tm3, sms_cnt_tm2, sms_cnt_tm1, sms_cnt_tm0] AS sms_cnt_lags
FROM lags
