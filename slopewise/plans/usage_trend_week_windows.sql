-- Usage trends in twelve weekly windows over ninety days.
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
       [((coalesce(CASE WHEN isnan(data_mb_tm0) THEN 0.0 ELSE CAST(data_mb_tm0 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm1) THEN 0.0 ELSE CAST(data_mb_tm1 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm2) THEN 0.0 ELSE CAST(data_mb_tm2 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm4) THEN 0.0 ELSE CAST(data_mb_tm4 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm5) THEN 0.0 ELSE CAST(data_mb_tm5 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm6) THEN 0.0 ELSE CAST(data_mb_tm6 AS DOUBLE) END, 0.0) * -6)) / 56.0, ((coalesce(CASE WHEN isnan(data_mb_tm7) THEN 0.0 ELSE CAST(data_mb_tm7 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm8) THEN 0.0 ELSE CAST(data_mb_tm8 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm9) THEN 0.0 ELSE CAST(data_mb_tm9 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm11) THEN 0.0 ELSE CAST(data_mb_tm11 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm12) THEN 0.0 ELSE CAST(data_mb_tm12 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm13) THEN 0.0 ELSE CAST(data_mb_tm13 AS DOUBLE) END, 0.0) * -6)) / 56.0, ((coalesce(CASE WHEN isnan(data_mb_tm14) THEN 0.0 ELSE CAST(data_mb_tm14 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm15) THEN 0.0 ELSE CAST(data_mb_tm15 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm16) THEN 0.0 ELSE CAST(data_mb_tm16 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm18) THEN 0.0 ELSE CAST(data_mb_tm18 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm19) THEN 0.0 ELSE CAST(data_mb_tm19 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm20) THEN 0.0 ELSE CAST(data_mb_tm20 AS DOUBLE) END, 0.0) * -6)) / 56.0, ((coalesce(CASE WHEN isnan(data_mb_tm21) THEN 0.0 ELSE CAST(data_mb_tm21 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm22) THEN 0.0 ELSE CAST(data_mb_tm22 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm23) THEN 0.0 ELSE CAST(data_mb_tm23 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm25) THEN 0.0 ELSE CAST(data_mb_tm25 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm26) THEN 0.0 ELSE CAST(data_mb_tm26 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm27) THEN 0.0 ELSE CAST(data_mb_tm27 AS DOUBLE) END, 0.0) * -6)) / 56.0, ((coalesce(CASE WHEN isnan(data_mb_tm28) THEN 0.0 ELSE CAST(data_mb_tm28 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm29) THEN 0.0 ELSE CAST(data_mb_tm29 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm30) THEN 0.0 ELSE CAST(data_mb_tm30 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm32) THEN 0.0 ELSE CAST(data_mb_tm32 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm33) THEN 0.0 ELSE CAST(data_mb_tm33 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm34) THEN 0.0 ELSE CAST(data_mb_tm34 AS DOUBLE) END, 0.0) * -6)) / 56.0, ((coalesce(CASE WHEN isnan(data_mb_tm35) THEN 0.0 ELSE CAST(data_mb_tm35 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm36) THEN 0.0 ELSE CAST(data_mb_tm36 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm37) THEN 0.0 ELSE CAST(data_mb_tm37 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm39) THEN 0.0 ELSE CAST(data_mb_tm39 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm40) THEN 0.0 ELSE CAST(data_mb_tm40 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm41) THEN 0.0 ELSE CAST(data_mb_tm41 AS DOUBLE) END, 0.0) * -6)) / 56.0, ((coalesce(CASE WHEN isnan(data_mb_tm42) THEN 0.0 ELSE CAST(data_mb_tm42 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm43) THEN 0.0 ELSE CAST(data_mb_tm43 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm44) THEN 0.0 ELSE CAST(data_mb_tm44 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm46) THEN 0.0 ELSE CAST(data_mb_tm46 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm47) THEN 0.0 ELSE CAST(data_mb_tm47 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm48) THEN 0.0 ELSE CAST(data_mb_tm48 AS DOUBLE) END, 0.0) * -6)) / 56.0, ((coalesce(CASE WHEN isnan(data_mb_tm49) THEN 0.0 ELSE CAST(data_mb_tm49 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm50) THEN 0.0 ELSE CAST(data_mb_tm50 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm51) THEN 0.0 ELSE CAST(data_mb_tm51 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm53) THEN 0.0 ELSE CAST(data_mb_tm53 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm54) THEN 0.0 ELSE CAST(data_mb_tm54 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm55) THEN 0.0 ELSE CAST(data_mb_tm55 AS DOUBLE) END, 0.0) * -6)) / 56.0, ((coalesce(CASE WHEN isnan(data_mb_tm56) THEN 0.0 ELSE CAST(data_mb_tm56 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm57) THEN 0.0 ELSE CAST(data_mb_tm57 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm58) THEN 0.0 ELSE CAST(data_mb_tm58 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm60) THEN 0.0 ELSE CAST(data_mb_tm60 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm61) THEN 0.0 ELSE CAST(data_mb_tm61 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm62) THEN 0.0 ELSE CAST(data_mb_tm62 AS DOUBLE) END, 0.0) * -6)) / 56.0, ((coalesce(CASE WHEN isnan(data_mb_tm63) THEN 0.0 ELSE CAST(data_mb_tm63 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm64) THEN 0.0 ELSE CAST(data_mb_tm64 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm65) THEN 0.0 ELSE CAST(data_mb_tm65 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm67) THEN 0.0 ELSE CAST(data_mb_tm67 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm68) THEN 0.0 ELSE CAST(data_mb_tm68 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm69) THEN 0.0 ELSE CAST(data_mb_tm69 AS DOUBLE) END, 0.0) * -6)) / 56.0, ((coalesce(CASE WHEN isnan(data_mb_tm70) THEN 0.0 ELSE CAST(data_mb_tm70 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm71) THEN 0.0 ELSE CAST(data_mb_tm71 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm72) THEN 0.0 ELSE CAST(data_mb_tm72 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm74) THEN 0.0 ELSE CAST(data_mb_tm74 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm75) THEN 0.0 ELSE CAST(data_mb_tm75 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm76) THEN 0.0 ELSE CAST(data_mb_tm76 AS DOUBLE) END, 0.0) * -6)) / 56.0, ((coalesce(CASE WHEN isnan(data_mb_tm77) THEN 0.0 ELSE CAST(data_mb_tm77 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm78) THEN 0.0 ELSE CAST(data_mb_tm78 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm79) THEN 0.0 ELSE CAST(data_mb_tm79 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm81) THEN 0.0 ELSE CAST(data_mb_tm81 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm82) THEN 0.0 ELSE CAST(data_mb_tm82 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm83) THEN 0.0 ELSE CAST(data_mb_tm83 AS DOUBLE) END, 0.0) * -6)) / 56.0] AS velo_m_window_data_mb,
       [((coalesce(CASE WHEN isnan(voice_min_tm0) THEN 0.0 ELSE CAST(voice_min_tm0 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm1) THEN 0.0 ELSE CAST(voice_min_tm1 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm2) THEN 0.0 ELSE CAST(voice_min_tm2 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm4) THEN 0.0 ELSE CAST(voice_min_tm4 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm5) THEN 0.0 ELSE CAST(voice_min_tm5 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm6) THEN 0.0 ELSE CAST(voice_min_tm6 AS DOUBLE) END, 0.0) * -6)) / 56.0, ((coalesce(CASE WHEN isnan(voice_min_tm7) THEN 0.0 ELSE CAST(voice_min_tm7 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm8) THEN 0.0 ELSE CAST(voice_min_tm8 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm9) THEN 0.0 ELSE CAST(voice_min_tm9 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm11) THEN 0.0 ELSE CAST(voice_min_tm11 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm12) THEN 0.0 ELSE CAST(voice_min_tm12 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm13) THEN 0.0 ELSE CAST(voice_min_tm13 AS DOUBLE) END, 0.0) * -6)) / 56.0, ((coalesce(CASE WHEN isnan(voice_min_tm14) THEN 0.0 ELSE CAST(voice_min_tm14 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm15) THEN 0.0 ELSE CAST(voice_min_tm15 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm16) THEN 0.0 ELSE CAST(voice_min_tm16 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm18) THEN 0.0 ELSE CAST(voice_min_tm18 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm19) THEN 0.0 ELSE CAST(voice_min_tm19 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm20) THEN 0.0 ELSE CAST(voice_min_tm20 AS DOUBLE) END, 0.0) * -6)) / 56.0, ((coalesce(CASE WHEN isnan(voice_min_tm21) THEN 0.0 ELSE CAST(voice_min_tm21 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm22) THEN 0.0 ELSE CAST(voice_min_tm22 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm23) THEN 0.0 ELSE CAST(voice_min_tm23 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm25) THEN 0.0 ELSE CAST(voice_min_tm25 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm26) THEN 0.0 ELSE CAST(voice_min_tm26 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm27) THEN 0.0 ELSE CAST(voice_min_tm27 AS DOUBLE) END, 0.0) * -6)) / 56.0, ((coalesce(CASE WHEN isnan(voice_min_tm28) THEN 0.0 ELSE CAST(voice_min_tm28 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm29) THEN 0.0 ELSE CAST(voice_min_tm29 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm30) THEN 0.0 ELSE CAST(voice_min_tm30 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm32) THEN 0.0 ELSE CAST(voice_min_tm32 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm33) THEN 0.0 ELSE CAST(voice_min_tm33 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm34) THEN 0.0 ELSE CAST(voice_min_tm34 AS DOUBLE) END, 0.0) * -6)) / 56.0, ((coalesce(CASE WHEN isnan(voice_min_tm35) THEN 0.0 ELSE CAST(voice_min_tm35 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm36) THEN 0.0 ELSE CAST(voice_min_tm36 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm37) THEN 0.0 ELSE CAST(voice_min_tm37 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm39) THEN 0.0 ELSE CAST(voice_min_tm39 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm40) THEN 0.0 ELSE CAST(voice_min_tm40 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm41) THEN 0.0 ELSE CAST(voice_min_tm41 AS DOUBLE) END, 0.0) * -6)) / 56.0, ((coalesce(CASE WHEN isnan(voice_min_tm42) THEN 0.0 ELSE CAST(voice_min_tm42 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm43) THEN 0.0 ELSE CAST(voice_min_tm43 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm44) THEN 0.0 ELSE CAST(voice_min_tm44 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm46) THEN 0.0 ELSE CAST(voice_min_tm46 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm47) THEN 0.0 ELSE CAST(voice_min_tm47 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm48) THEN 0.0 ELSE CAST(voice_min_tm48 AS DOUBLE) END, 0.0) * -6)) / 56.0, ((coalesce(CASE WHEN isnan(voice_min_tm49) THEN 0.0 ELSE CAST(voice_min_tm49 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm50) THEN 0.0 ELSE CAST(voice_min_tm50 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm51) THEN 0.0 ELSE CAST(voice_min_tm51 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm53) THEN 0.0 ELSE CAST(voice_min_tm53 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm54) THEN 0.0 ELSE CAST(voice_min_tm54 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm55) THEN 0.0 ELSE CAST(voice_min_tm55 AS DOUBLE) END, 0.0) * -6)) / 56.0, ((coalesce(CASE WHEN isnan(voice_min_tm56) THEN 0.0 ELSE CAST(voice_min_tm56 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm57) THEN 0.0 ELSE CAST(voice_min_tm57 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm58) THEN 0.0 ELSE CAST(voice_min_tm58 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm60) THEN 0.0 ELSE CAST(voice_min_tm60 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm61) THEN 0.0 ELSE CAST(voice_min_tm61 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm62) THEN 0.0 ELSE CAST(voice_min_tm62 AS DOUBLE) END, 0.0) * -6)) / 56.0, ((coalesce(CASE WHEN isnan(voice_min_tm63) THEN 0.0 ELSE CAST(voice_min_tm63 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm64) THEN 0.0 ELSE CAST(voice_min_tm64 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm65) THEN 0.0 ELSE CAST(voice_min_tm65 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm67) THEN 0.0 ELSE CAST(voice_min_tm67 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm68) THEN 0.0 ELSE CAST(voice_min_tm68 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm69) THEN 0.0 ELSE CAST(voice_min_tm69 AS DOUBLE) END, 0.0) * -6)) / 56.0, ((coalesce(CASE WHEN isnan(voice_min_tm70) THEN 0.0 ELSE CAST(voice_min_tm70 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm71) THEN 0.0 ELSE CAST(voice_min_tm71 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm72) THEN 0.0 ELSE CAST(voice_min_tm72 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm74) THEN 0.0 ELSE CAST(voice_min_tm74 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm75) THEN 0.0 ELSE CAST(voice_min_tm75 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm76) THEN 0.0 ELSE CAST(voice_min_tm76 AS DOUBLE) END, 0.0) * -6)) / 56.0, ((coalesce(CASE WHEN isnan(voice_min_tm77) THEN 0.0 ELSE CAST(voice_min_tm77 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm78) THEN 0.0 ELSE CAST(voice_min_tm78 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm79) THEN 0.0 ELSE CAST(voice_min_tm79 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm81) THEN 0.0 ELSE CAST(voice_min_tm81 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm82) THEN 0.0 ELSE CAST(voice_min_tm82 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm83) THEN 0.0 ELSE CAST(voice_min_tm83 AS DOUBLE) END, 0.0) * -6)) / 56.0] AS velo_m_window_voice_min,
       [CAST((coalesce(CAST(sms_cnt_tm0 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm1 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm2 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm4 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm5 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm6 AS BIGINT), 0) * -6) AS DOUBLE) / 56.0, CAST((coalesce(CAST(sms_cnt_tm7 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm8 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm9 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm11 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm12 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm13 AS BIGINT), 0) * -6) AS DOUBLE) / 56.0, CAST((coalesce(CAST(sms_cnt_tm14 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm15 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm16 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm18 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm19 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm20 AS BIGINT), 0) * -6) AS DOUBLE) / 56.0, CAST((coalesce(CAST(sms_cnt_tm21 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm22 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm23 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm25 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm26 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm27 AS BIGINT), 0) * -6) AS DOUBLE) / 56.0, CAST((coalesce(CAST(sms_cnt_tm28 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm29 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm30 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm32 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm33 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm34 AS BIGINT), 0) * -6) AS DOUBLE) / 56.0, CAST((coalesce(CAST(sms_cnt_tm35 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm36 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm37 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm39 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm40 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm41 AS BIGINT), 0) * -6) AS DOUBLE) / 56.0, CAST((coalesce(CAST(sms_cnt_tm42 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm43 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm44 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm46 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm47 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm48 AS BIGINT), 0) * -6) AS DOUBLE) / 56.0, CAST((coalesce(CAST(sms_cnt_tm49 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm50 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm51 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm53 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm54 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm55 AS BIGINT), 0) * -6) AS DOUBLE) / 56.0, CAST((coalesce(CAST(sms_cnt_tm56 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm57 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm58 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm60 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm61 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm62 AS BIGINT), 0) * -6) AS DOUBLE) / 56.0, CAST((coalesce(CAST(sms_cnt_tm63 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm64 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm65 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm67 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm68 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm69 AS BIGINT), 0) * -6) AS DOUBLE) / 56.0, CAST((coalesce(CAST(sms_cnt_tm70 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm71 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm72 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm74 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm75 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm76 AS BIGINT), 0) * -6) AS DOUBLE) / 56.0, CAST((coalesce(CAST(sms_cnt_tm77 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm78 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm79 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm81 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm82 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm83 AS BIGINT), 0) * -6) AS DOUBLE) / 56.0] AS velo_m_window_sms_cnt,
       [(((coalesce(CASE WHEN isnan(data_mb_tm0) THEN 0.0 ELSE CAST(data_mb_tm0 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm1) THEN 0.0 ELSE CAST(data_mb_tm1 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm2) THEN 0.0 ELSE CAST(data_mb_tm2 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm3) THEN 0.0 ELSE CAST(data_mb_tm3 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm4) THEN 0.0 ELSE CAST(data_mb_tm4 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm5) THEN 0.0 ELSE CAST(data_mb_tm5 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm6) THEN 0.0 ELSE CAST(data_mb_tm6 AS DOUBLE) END, 0.0)) * 112 - (coalesce(CASE WHEN isnan(data_mb_tm0) THEN 0.0 ELSE CAST(data_mb_tm0 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm1) THEN 0.0 ELSE CAST(data_mb_tm1 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm2) THEN 0.0 ELSE CAST(data_mb_tm2 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm4) THEN 0.0 ELSE CAST(data_mb_tm4 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm5) THEN 0.0 ELSE CAST(data_mb_tm5 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm6) THEN 0.0 ELSE CAST(data_mb_tm6 AS DOUBLE) END, 0.0) * -6) * 1218)) / 784.0, (((coalesce(CASE WHEN isnan(data_mb_tm7) THEN 0.0 ELSE CAST(data_mb_tm7 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm8) THEN 0.0 ELSE CAST(data_mb_tm8 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm9) THEN 0.0 ELSE CAST(data_mb_tm9 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm10) THEN 0.0 ELSE CAST(data_mb_tm10 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm11) THEN 0.0 ELSE CAST(data_mb_tm11 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm12) THEN 0.0 ELSE CAST(data_mb_tm12 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm13) THEN 0.0 ELSE CAST(data_mb_tm13 AS DOUBLE) END, 0.0)) * 112 - (coalesce(CASE WHEN isnan(data_mb_tm7) THEN 0.0 ELSE CAST(data_mb_tm7 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm8) THEN 0.0 ELSE CAST(data_mb_tm8 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm9) THEN 0.0 ELSE CAST(data_mb_tm9 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm11) THEN 0.0 ELSE CAST(data_mb_tm11 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm12) THEN 0.0 ELSE CAST(data_mb_tm12 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm13) THEN 0.0 ELSE CAST(data_mb_tm13 AS DOUBLE) END, 0.0) * -6) * 1120)) / 784.0, (((coalesce(CASE WHEN isnan(data_mb_tm14) THEN 0.0 ELSE CAST(data_mb_tm14 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm15) THEN 0.0 ELSE CAST(data_mb_tm15 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm16) THEN 0.0 ELSE CAST(data_mb_tm16 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm17) THEN 0.0 ELSE CAST(data_mb_tm17 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm18) THEN 0.0 ELSE CAST(data_mb_tm18 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm19) THEN 0.0 ELSE CAST(data_mb_tm19 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm20) THEN 0.0 ELSE CAST(data_mb_tm20 AS DOUBLE) END, 0.0)) * 112 - (coalesce(CASE WHEN isnan(data_mb_tm14) THEN 0.0 ELSE CAST(data_mb_tm14 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm15) THEN 0.0 ELSE CAST(data_mb_tm15 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm16) THEN 0.0 ELSE CAST(data_mb_tm16 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm18) THEN 0.0 ELSE CAST(data_mb_tm18 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm19) THEN 0.0 ELSE CAST(data_mb_tm19 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm20) THEN 0.0 ELSE CAST(data_mb_tm20 AS DOUBLE) END, 0.0) * -6) * 1022)) / 784.0, (((coalesce(CASE WHEN isnan(data_mb_tm21) THEN 0.0 ELSE CAST(data_mb_tm21 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm22) THEN 0.0 ELSE CAST(data_mb_tm22 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm23) THEN 0.0 ELSE CAST(data_mb_tm23 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm24) THEN 0.0 ELSE CAST(data_mb_tm24 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm25) THEN 0.0 ELSE CAST(data_mb_tm25 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm26) THEN 0.0 ELSE CAST(data_mb_tm26 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm27) THEN 0.0 ELSE CAST(data_mb_tm27 AS DOUBLE) END, 0.0)) * 112 - (coalesce(CASE WHEN isnan(data_mb_tm21) THEN 0.0 ELSE CAST(data_mb_tm21 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm22) THEN 0.0 ELSE CAST(data_mb_tm22 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm23) THEN 0.0 ELSE CAST(data_mb_tm23 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm25) THEN 0.0 ELSE CAST(data_mb_tm25 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm26) THEN 0.0 ELSE CAST(data_mb_tm26 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm27) THEN 0.0 ELSE CAST(data_mb_tm27 AS DOUBLE) END, 0.0) * -6) * 924)) / 784.0, (((coalesce(CASE WHEN isnan(data_mb_tm28) THEN 0.0 ELSE CAST(data_mb_tm28 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm29) THEN 0.0 ELSE CAST(data_mb_tm29 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm30) THEN 0.0 ELSE CAST(data_mb_tm30 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm31) THEN 0.0 ELSE CAST(data_mb_tm31 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm32) THEN 0.0 ELSE CAST(data_mb_tm32 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm33) THEN 0.0 ELSE CAST(data_mb_tm33 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm34) THEN 0.0 ELSE CAST(data_mb_tm34 AS DOUBLE) END, 0.0)) * 112 - (coalesce(CASE WHEN isnan(data_mb_tm28) THEN 0.0 ELSE CAST(data_mb_tm28 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm29) THEN 0.0 ELSE CAST(data_mb_tm29 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm30) THEN 0.0 ELSE CAST(data_mb_tm30 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm32) THEN 0.0 ELSE CAST(data_mb_tm32 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm33) THEN 0.0 ELSE CAST(data_mb_tm33 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm34) THEN 0.0 ELSE CAST(data_mb_tm34 AS DOUBLE) END, 0.0) * -6) * 826)) / 784.0, (((coalesce(CASE WHEN isnan(data_mb_tm35) THEN 0.0 ELSE CAST(data_mb_tm35 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm36) THEN 0.0 ELSE CAST(data_mb_tm36 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm37) THEN 0.0 ELSE CAST(data_mb_tm37 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm38) THEN 0.0 ELSE CAST(data_mb_tm38 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm39) THEN 0.0 ELSE CAST(data_mb_tm39 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm40) THEN 0.0 ELSE CAST(data_mb_tm40 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm41) THEN 0.0 ELSE CAST(data_mb_tm41 AS DOUBLE) END, 0.0)) * 112 - (coalesce(CASE WHEN isnan(data_mb_tm35) THEN 0.0 ELSE CAST(data_mb_tm35 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm36) THEN 0.0 ELSE CAST(data_mb_tm36 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm37) THEN 0.0 ELSE CAST(data_mb_tm37 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm39) THEN 0.0 ELSE CAST(data_mb_tm39 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm40) THEN 0.0 ELSE CAST(data_mb_tm40 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm41) THEN 0.0 ELSE CAST(data_mb_tm41 AS DOUBLE) END, 0.0) * -6) * 728)) / 784.0, (((coalesce(CASE WHEN isnan(data_mb_tm42) THEN 0.0 ELSE CAST(data_mb_tm42 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm43) THEN 0.0 ELSE CAST(data_mb_tm43 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm44) THEN 0.0 ELSE CAST(data_mb_tm44 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm45) THEN 0.0 ELSE CAST(data_mb_tm45 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm46) THEN 0.0 ELSE CAST(data_mb_tm46 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm47) THEN 0.0 ELSE CAST(data_mb_tm47 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm48) THEN 0.0 ELSE CAST(data_mb_tm48 AS DOUBLE) END, 0.0)) * 112 - (coalesce(CASE WHEN isnan(data_mb_tm42) THEN 0.0 ELSE CAST(data_mb_tm42 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm43) THEN 0.0 ELSE CAST(data_mb_tm43 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm44) THEN 0.0 ELSE CAST(data_mb_tm44 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm46) THEN 0.0 ELSE CAST(data_mb_tm46 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm47) THEN 0.0 ELSE CAST(data_mb_tm47 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm48) THEN 0.0 ELSE CAST(data_mb_tm48 AS DOUBLE) END, 0.0) * -6) * 630)) / 784.0, (((coalesce(CASE WHEN isnan(data_mb_tm49) THEN 0.0 ELSE CAST(data_mb_tm49 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm50) THEN 0.0 ELSE CAST(data_mb_tm50 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm51) THEN 0.0 ELSE CAST(data_mb_tm51 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm52) THEN 0.0 ELSE CAST(data_mb_tm52 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm53) THEN 0.0 ELSE CAST(data_mb_tm53 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm54) THEN 0.0 ELSE CAST(data_mb_tm54 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm55) THEN 0.0 ELSE CAST(data_mb_tm55 AS DOUBLE) END, 0.0)) * 112 - (coalesce(CASE WHEN isnan(data_mb_tm49) THEN 0.0 ELSE CAST(data_mb_tm49 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm50) THEN 0.0 ELSE CAST(data_mb_tm50 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm51) THEN 0.0 ELSE CAST(data_mb_tm51 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm53) THEN 0.0 ELSE CAST(data_mb_tm53 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm54) THEN 0.0 ELSE CAST(data_mb_tm54 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm55) THEN 0.0 ELSE CAST(data_mb_tm55 AS DOUBLE) END, 0.0) * -6) * 532)) / 784.0, (((coalesce(CASE WHEN isnan(data_mb_tm56) THEN 0.0 ELSE CAST(data_mb_tm56 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm57) THEN 0.0 ELSE CAST(data_mb_tm57 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm58) THEN 0.0 ELSE CAST(data_mb_tm58 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm59) THEN 0.0 ELSE CAST(data_mb_tm59 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm60) THEN 0.0 ELSE CAST(data_mb_tm60 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm61) THEN 0.0 ELSE CAST(data_mb_tm61 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm62) THEN 0.0 ELSE CAST(data_mb_tm62 AS DOUBLE) END, 0.0)) * 112 - (coalesce(CASE WHEN isnan(data_mb_tm56) THEN 0.0 ELSE CAST(data_mb_tm56 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm57) THEN 0.0 ELSE CAST(data_mb_tm57 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm58) THEN 0.0 ELSE CAST(data_mb_tm58 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm60) THEN 0.0 ELSE CAST(data_mb_tm60 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm61) THEN 0.0 ELSE CAST(data_mb_tm61 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm62) THEN 0.0 ELSE CAST(data_mb_tm62 AS DOUBLE) END, 0.0) * -6) * 434)) / 784.0, (((coalesce(CASE WHEN isnan(data_mb_tm63) THEN 0.0 ELSE CAST(data_mb_tm63 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm64) THEN 0.0 ELSE CAST(data_mb_tm64 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm65) THEN 0.0 ELSE CAST(data_mb_tm65 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm66) THEN 0.0 ELSE CAST(data_mb_tm66 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm67) THEN 0.0 ELSE CAST(data_mb_tm67 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm68) THEN 0.0 ELSE CAST(data_mb_tm68 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm69) THEN 0.0 ELSE CAST(data_mb_tm69 AS DOUBLE) END, 0.0)) * 112 - (coalesce(CASE WHEN isnan(data_mb_tm63) THEN 0.0 ELSE CAST(data_mb_tm63 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm64) THEN 0.0 ELSE CAST(data_mb_tm64 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm65) THEN 0.0 ELSE CAST(data_mb_tm65 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm67) THEN 0.0 ELSE CAST(data_mb_tm67 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm68) THEN 0.0 ELSE CAST(data_mb_tm68 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm69) THEN 0.0 ELSE CAST(data_mb_tm69 AS DOUBLE) END, 0.0) * -6) * 336)) / 784.0, (((coalesce(CASE WHEN isnan(data_mb_tm70) THEN 0.0 ELSE CAST(data_mb_tm70 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm71) THEN 0.0 ELSE CAST(data_mb_tm71 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm72) THEN 0.0 ELSE CAST(data_mb_tm72 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm73) THEN 0.0 ELSE CAST(data_mb_tm73 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm74) THEN 0.0 ELSE CAST(data_mb_tm74 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm75) THEN 0.0 ELSE CAST(data_mb_tm75 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm76) THEN 0.0 ELSE CAST(data_mb_tm76 AS DOUBLE) END, 0.0)) * 112 - (coalesce(CASE WHEN isnan(data_mb_tm70) THEN 0.0 ELSE CAST(data_mb_tm70 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm71) THEN 0.0 ELSE CAST(data_mb_tm71 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm72) THEN 0.0 ELSE CAST(data_mb_tm72 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm74) THEN 0.0 ELSE CAST(data_mb_tm74 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm75) THEN 0.0 ELSE CAST(data_mb_tm75 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm76) THEN 0.0 ELSE CAST(data_mb_tm76 AS DOUBLE) END, 0.0) * -6) * 238)) / 784.0, (((coalesce(CASE WHEN isnan(data_mb_tm77) THEN 0.0 ELSE CAST(data_mb_tm77 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm78) THEN 0.0 ELSE CAST(data_mb_tm78 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm79) THEN 0.0 ELSE CAST(data_mb_tm79 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm80) THEN 0.0 ELSE CAST(data_mb_tm80 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm81) THEN 0.0 ELSE CAST(data_mb_tm81 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm82) THEN 0.0 ELSE CAST(data_mb_tm82 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(data_mb_tm83) THEN 0.0 ELSE CAST(data_mb_tm83 AS DOUBLE) END, 0.0)) * 112 - (coalesce(CASE WHEN isnan(data_mb_tm77) THEN 0.0 ELSE CAST(data_mb_tm77 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm78) THEN 0.0 ELSE CAST(data_mb_tm78 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm79) THEN 0.0 ELSE CAST(data_mb_tm79 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm81) THEN 0.0 ELSE CAST(data_mb_tm81 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm82) THEN 0.0 ELSE CAST(data_mb_tm82 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm83) THEN 0.0 ELSE CAST(data_mb_tm83 AS DOUBLE) END, 0.0) * -6) * 140)) / 784.0] AS velo_b_window_data_mb,
       [(((coalesce(CASE WHEN isnan(voice_min_tm0) THEN 0.0 ELSE CAST(voice_min_tm0 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm1) THEN 0.0 ELSE CAST(voice_min_tm1 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm2) THEN 0.0 ELSE CAST(voice_min_tm2 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm3) THEN 0.0 ELSE CAST(voice_min_tm3 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm4) THEN 0.0 ELSE CAST(voice_min_tm4 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm5) THEN 0.0 ELSE CAST(voice_min_tm5 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm6) THEN 0.0 ELSE CAST(voice_min_tm6 AS DOUBLE) END, 0.0)) * 112 - (coalesce(CASE WHEN isnan(voice_min_tm0) THEN 0.0 ELSE CAST(voice_min_tm0 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm1) THEN 0.0 ELSE CAST(voice_min_tm1 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm2) THEN 0.0 ELSE CAST(voice_min_tm2 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm4) THEN 0.0 ELSE CAST(voice_min_tm4 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm5) THEN 0.0 ELSE CAST(voice_min_tm5 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm6) THEN 0.0 ELSE CAST(voice_min_tm6 AS DOUBLE) END, 0.0) * -6) * 1218)) / 784.0, (((coalesce(CASE WHEN isnan(voice_min_tm7) THEN 0.0 ELSE CAST(voice_min_tm7 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm8) THEN 0.0 ELSE CAST(voice_min_tm8 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm9) THEN 0.0 ELSE CAST(voice_min_tm9 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm10) THEN 0.0 ELSE CAST(voice_min_tm10 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm11) THEN 0.0 ELSE CAST(voice_min_tm11 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm12) THEN 0.0 ELSE CAST(voice_min_tm12 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm13) THEN 0.0 ELSE CAST(voice_min_tm13 AS DOUBLE) END, 0.0)) * 112 - (coalesce(CASE WHEN isnan(voice_min_tm7) THEN 0.0 ELSE CAST(voice_min_tm7 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm8) THEN 0.0 ELSE CAST(voice_min_tm8 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm9) THEN 0.0 ELSE CAST(voice_min_tm9 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm11) THEN 0.0 ELSE CAST(voice_min_tm11 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm12) THEN 0.0 ELSE CAST(voice_min_tm12 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm13) THEN 0.0 ELSE CAST(voice_min_tm13 AS DOUBLE) END, 0.0) * -6) * 1120)) / 784.0, (((coalesce(CASE WHEN isnan(voice_min_tm14) THEN 0.0 ELSE CAST(voice_min_tm14 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm15) THEN 0.0 ELSE CAST(voice_min_tm15 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm16) THEN 0.0 ELSE CAST(voice_min_tm16 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm17) THEN 0.0 ELSE CAST(voice_min_tm17 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm18) THEN 0.0 ELSE CAST(voice_min_tm18 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm19) THEN 0.0 ELSE CAST(voice_min_tm19 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm20) THEN 0.0 ELSE CAST(voice_min_tm20 AS DOUBLE) END, 0.0)) * 112 - (coalesce(CASE WHEN isnan(voice_min_tm14) THEN 0.0 ELSE CAST(voice_min_tm14 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm15) THEN 0.0 ELSE CAST(voice_min_tm15 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm16) THEN 0.0 ELSE CAST(voice_min_tm16 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm18) THEN 0.0 ELSE CAST(voice_min_tm18 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm19) THEN 0.0 ELSE CAST(voice_min_tm19 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm20) THEN 0.0 ELSE CAST(voice_min_tm20 AS DOUBLE) END, 0.0) * -6) * 1022)) / 784.0, (((coalesce(CASE WHEN isnan(voice_min_tm21) THEN 0.0 ELSE CAST(voice_min_tm21 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm22) THEN 0.0 ELSE CAST(voice_min_tm22 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm23) THEN 0.0 ELSE CAST(voice_min_tm23 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm24) THEN 0.0 ELSE CAST(voice_min_tm24 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm25) THEN 0.0 ELSE CAST(voice_min_tm25 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm26) THEN 0.0 ELSE CAST(voice_min_tm26 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm27) THEN 0.0 ELSE CAST(voice_min_tm27 AS DOUBLE) END, 0.0)) * 112 - (coalesce(CASE WHEN isnan(voice_min_tm21) THEN 0.0 ELSE CAST(voice_min_tm21 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm22) THEN 0.0 ELSE CAST(voice_min_tm22 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm23) THEN 0.0 ELSE CAST(voice_min_tm23 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm25) THEN 0.0 ELSE CAST(voice_min_tm25 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm26) THEN 0.0 ELSE CAST(voice_min_tm26 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm27) THEN 0.0 ELSE CAST(voice_min_tm27 AS DOUBLE) END, 0.0) * -6) * 924)) / 784.0, (((coalesce(CASE WHEN isnan(voice_min_tm28) THEN 0.0 ELSE CAST(voice_min_tm28 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm29) THEN 0.0 ELSE CAST(voice_min_tm29 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm30) THEN 0.0 ELSE CAST(voice_min_tm30 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm31) THEN 0.0 ELSE CAST(voice_min_tm31 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm32) THEN 0.0 ELSE CAST(voice_min_tm32 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm33) THEN 0.0 ELSE CAST(voice_min_tm33 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm34) THEN 0.0 ELSE CAST(voice_min_tm34 AS DOUBLE) END, 0.0)) * 112 - (coalesce(CASE WHEN isnan(voice_min_tm28) THEN 0.0 ELSE CAST(voice_min_tm28 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm29) THEN 0.0 ELSE CAST(voice_min_tm29 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm30) THEN 0.0 ELSE CAST(voice_min_tm30 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm32) THEN 0.0 ELSE CAST(voice_min_tm32 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm33) THEN 0.0 ELSE CAST(voice_min_tm33 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm34) THEN 0.0 ELSE CAST(voice_min_tm34 AS DOUBLE) END, 0.0) * -6) * 826)) / 784.0, (((coalesce(CASE WHEN isnan(voice_min_tm35) THEN 0.0 ELSE CAST(voice_min_tm35 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm36) THEN 0.0 ELSE CAST(voice_min_tm36 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm37) THEN 0.0 ELSE CAST(voice_min_tm37 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm38) THEN 0.0 ELSE CAST(voice_min_tm38 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm39) THEN 0.0 ELSE CAST(voice_min_tm39 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm40) THEN 0.0 ELSE CAST(voice_min_tm40 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm41) THEN 0.0 ELSE CAST(voice_min_tm41 AS DOUBLE) END, 0.0)) * 112 - (coalesce(CASE WHEN isnan(voice_min_tm35) THEN 0.0 ELSE CAST(voice_min_tm35 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm36) THEN 0.0 ELSE CAST(voice_min_tm36 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm37) THEN 0.0 ELSE CAST(voice_min_tm37 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm39) THEN 0.0 ELSE CAST(voice_min_tm39 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm40) THEN 0.0 ELSE CAST(voice_min_tm40 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm41) THEN 0.0 ELSE CAST(voice_min_tm41 AS DOUBLE) END, 0.0) * -6) * 728)) / 784.0, (((coalesce(CASE WHEN isnan(voice_min_tm42) THEN 0.0 ELSE CAST(voice_min_tm42 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm43) THEN 0.0 ELSE CAST(voice_min_tm43 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm44) THEN 0.0 ELSE CAST(voice_min_tm44 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm45) THEN 0.0 ELSE CAST(voice_min_tm45 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm46) THEN 0.0 ELSE CAST(voice_min_tm46 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm47) THEN 0.0 ELSE CAST(voice_min_tm47 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm48) THEN 0.0 ELSE CAST(voice_min_tm48 AS DOUBLE) END, 0.0)) * 112 - (coalesce(CASE WHEN isnan(voice_min_tm42) THEN 0.0 ELSE CAST(voice_min_tm42 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm43) THEN 0.0 ELSE CAST(voice_min_tm43 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm44) THEN 0.0 ELSE CAST(voice_min_tm44 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm46) THEN 0.0 ELSE CAST(voice_min_tm46 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm47) THEN 0.0 ELSE CAST(voice_min_tm47 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm48) THEN 0.0 ELSE CAST(voice_min_tm48 AS DOUBLE) END, 0.0) * -6) * 630)) / 784.0, (((coalesce(CASE WHEN isnan(voice_min_tm49) THEN 0.0 ELSE CAST(voice_min_tm49 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm50) THEN 0.0 ELSE CAST(voice_min_tm50 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm51) THEN 0.0 ELSE CAST(voice_min_tm51 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm52) THEN 0.0 ELSE CAST(voice_min_tm52 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm53) THEN 0.0 ELSE CAST(voice_min_tm53 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm54) THEN 0.0 ELSE CAST(voice_min_tm54 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm55) THEN 0.0 ELSE CAST(voice_min_tm55 AS DOUBLE) END, 0.0)) * 112 - (coalesce(CASE WHEN isnan(voice_min_tm49) THEN 0.0 ELSE CAST(voice_min_tm49 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm50) THEN 0.0 ELSE CAST(voice_min_tm50 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm51) THEN 0.0 ELSE CAST(voice_min_tm51 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm53) THEN 0.0 ELSE CAST(voice_min_tm53 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm54) THEN 0.0 ELSE CAST(voice_min_tm54 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm55) THEN 0.0 ELSE CAST(voice_min_tm55 AS DOUBLE) END, 0.0) * -6) * 532)) / 784.0, (((coalesce(CASE WHEN isnan(voice_min_tm56) THEN 0.0 ELSE CAST(voice_min_tm56 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm57) THEN 0.0 ELSE CAST(voice_min_tm57 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm58) THEN 0.0 ELSE CAST(voice_min_tm58 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm59) THEN 0.0 ELSE CAST(voice_min_tm59 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm60) THEN 0.0 ELSE CAST(voice_min_tm60 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm61) THEN 0.0 ELSE CAST(voice_min_tm61 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm62) THEN 0.0 ELSE CAST(voice_min_tm62 AS DOUBLE) END, 0.0)) * 112 - (coalesce(CASE WHEN isnan(voice_min_tm56) THEN 0.0 ELSE CAST(voice_min_tm56 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm57) THEN 0.0 ELSE CAST(voice_min_tm57 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm58) THEN 0.0 ELSE CAST(voice_min_tm58 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm60) THEN 0.0 ELSE CAST(voice_min_tm60 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm61) THEN 0.0 ELSE CAST(voice_min_tm61 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm62) THEN 0.0 ELSE CAST(voice_min_tm62 AS DOUBLE) END, 0.0) * -6) * 434)) / 784.0, (((coalesce(CASE WHEN isnan(voice_min_tm63) THEN 0.0 ELSE CAST(voice_min_tm63 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm64) THEN 0.0 ELSE CAST(voice_min_tm64 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm65) THEN 0.0 ELSE CAST(voice_min_tm65 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm66) THEN 0.0 ELSE CAST(voice_min_tm66 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm67) THEN 0.0 ELSE CAST(voice_min_tm67 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm68) THEN 0.0 ELSE CAST(voice_min_tm68 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm69) THEN 0.0 ELSE CAST(voice_min_tm69 AS DOUBLE) END, 0.0)) * 112 - (coalesce(CASE WHEN isnan(voice_min_tm63) THEN 0.0 ELSE CAST(voice_min_tm63 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm64) THEN 0.0 ELSE CAST(voice_min_tm64 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm65) THEN 0.0 ELSE CAST(voice_min_tm65 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm67) THEN 0.0 ELSE CAST(voice_min_tm67 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm68) THEN 0.0 ELSE CAST(voice_min_tm68 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm69) THEN 0.0 ELSE CAST(voice_min_tm69 AS DOUBLE) END, 0.0) * -6) * 336)) / 784.0, (((coalesce(CASE WHEN isnan(voice_min_tm70) THEN 0.0 ELSE CAST(voice_min_tm70 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm71) THEN 0.0 ELSE CAST(voice_min_tm71 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm72) THEN 0.0 ELSE CAST(voice_min_tm72 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm73) THEN 0.0 ELSE CAST(voice_min_tm73 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm74) THEN 0.0 ELSE CAST(voice_min_tm74 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm75) THEN 0.0 ELSE CAST(voice_min_tm75 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm76) THEN 0.0 ELSE CAST(voice_min_tm76 AS DOUBLE) END, 0.0)) * 112 - (coalesce(CASE WHEN isnan(voice_min_tm70) THEN 0.0 ELSE CAST(voice_min_tm70 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm71) THEN 0.0 ELSE CAST(voice_min_tm71 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm72) THEN 0.0 ELSE CAST(voice_min_tm72 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm74) THEN 0.0 ELSE CAST(voice_min_tm74 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm75) THEN 0.0 ELSE CAST(voice_min_tm75 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm76) THEN 0.0 ELSE CAST(voice_min_tm76 AS DOUBLE) END, 0.0) * -6) * 238)) / 784.0, (((coalesce(CASE WHEN isnan(voice_min_tm77) THEN 0.0 ELSE CAST(voice_min_tm77 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm78) THEN 0.0 ELSE CAST(voice_min_tm78 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm79) THEN 0.0 ELSE CAST(voice_min_tm79 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm80) THEN 0.0 ELSE CAST(voice_min_tm80 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm81) THEN 0.0 ELSE CAST(voice_min_tm81 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm82) THEN 0.0 ELSE CAST(voice_min_tm82 AS DOUBLE) END, 0.0) + coalesce(CASE WHEN isnan(voice_min_tm83) THEN 0.0 ELSE CAST(voice_min_tm83 AS DOUBLE) END, 0.0)) * 112 - (coalesce(CASE WHEN isnan(voice_min_tm77) THEN 0.0 ELSE CAST(voice_min_tm77 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm78) THEN 0.0 ELSE CAST(voice_min_tm78 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm79) THEN 0.0 ELSE CAST(voice_min_tm79 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm81) THEN 0.0 ELSE CAST(voice_min_tm81 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm82) THEN 0.0 ELSE CAST(voice_min_tm82 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm83) THEN 0.0 ELSE CAST(voice_min_tm83 AS DOUBLE) END, 0.0) * -6) * 140)) / 784.0] AS velo_b_window_voice_min,
       [CAST(((coalesce(CAST(sms_cnt_tm0 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm1 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm2 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm3 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm4 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm5 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm6 AS BIGINT), 0)) * 112 - (coalesce(CAST(sms_cnt_tm0 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm1 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm2 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm4 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm5 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm6 AS BIGINT), 0) * -6) * 1218) AS DOUBLE) / 784.0, CAST(((coalesce(CAST(sms_cnt_tm7 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm8 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm9 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm10 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm11 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm12 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm13 AS BIGINT), 0)) * 112 - (coalesce(CAST(sms_cnt_tm7 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm8 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm9 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm11 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm12 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm13 AS BIGINT), 0) * -6) * 1120) AS DOUBLE) / 784.0, CAST(((coalesce(CAST(sms_cnt_tm14 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm15 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm16 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm17 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm18 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm19 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm20 AS BIGINT), 0)) * 112 - (coalesce(CAST(sms_cnt_tm14 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm15 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm16 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm18 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm19 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm20 AS BIGINT), 0) * -6) * 1022) AS DOUBLE) / 784.0, CAST(((coalesce(CAST(sms_cnt_tm21 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm22 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm23 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm24 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm25 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm26 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm27 AS BIGINT), 0)) * 112 - (coalesce(CAST(sms_cnt_tm21 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm22 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm23 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm25 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm26 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm27 AS BIGINT), 0) * -6) * 924) AS DOUBLE) / 784.0, CAST(((coalesce(CAST(sms_cnt_tm28 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm29 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm30 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm31 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm32 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm33 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm34 AS BIGINT), 0)) * 112 - (coalesce(CAST(sms_cnt_tm28 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm29 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm30 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm32 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm33 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm34 AS BIGINT), 0) * -6) * 826) AS DOUBLE) / 784.0, CAST(((coalesce(CAST(sms_cnt_tm35 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm36 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm37 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm38 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm39 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm40 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm41 AS BIGINT), 0)) * 112 - (coalesce(CAST(sms_cnt_tm35 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm36 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm37 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm39 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm40 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm41 AS BIGINT), 0) * -6) * 728) AS DOUBLE) / 784.0, CAST(((coalesce(CAST(sms_cnt_tm42 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm43 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm44 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm45 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm46 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm47 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm48 AS BIGINT), 0)) * 112 - (coalesce(CAST(sms_cnt_tm42 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm43 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm44 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm46 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm47 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm48 AS BIGINT), 0) * -6) * 630) AS DOUBLE) / 784.0, CAST(((coalesce(CAST(sms_cnt_tm49 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm50 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm51 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm52 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm53 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm54 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm55 AS BIGINT), 0)) * 112 - (coalesce(CAST(sms_cnt_tm49 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm50 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm51 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm53 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm54 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm55 AS BIGINT), 0) * -6) * 532) AS DOUBLE) / 784.0, CAST(((coalesce(CAST(sms_cnt_tm56 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm57 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm58 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm59 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm60 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm61 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm62 AS BIGINT), 0)) * 112 - (coalesce(CAST(sms_cnt_tm56 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm57 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm58 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm60 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm61 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm62 AS BIGINT), 0) * -6) * 434) AS DOUBLE) / 784.0, CAST(((coalesce(CAST(sms_cnt_tm63 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm64 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm65 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm66 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm67 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm68 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm69 AS BIGINT), 0)) * 112 - (coalesce(CAST(sms_cnt_tm63 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm64 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm65 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm67 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm68 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm69 AS BIGINT), 0) * -6) * 336) AS DOUBLE) / 784.0, CAST(((coalesce(CAST(sms_cnt_tm70 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm71 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm72 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm73 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm74 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm75 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm76 AS BIGINT), 0)) * 112 - (coalesce(CAST(sms_cnt_tm70 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm71 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm72 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm74 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm75 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm76 AS BIGINT), 0) * -6) * 238) AS DOUBLE) / 784.0, CAST(((coalesce(CAST(sms_cnt_tm77 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm78 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm79 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm80 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm81 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm82 AS BIGINT), 0) + coalesce(CAST(sms_cnt_tm83 AS BIGINT), 0)) * 112 - (coalesce(CAST(sms_cnt_tm77 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm78 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm79 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm81 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm82 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm83 AS BIGINT), 0) * -6) * 140) AS DOUBLE) / 784.0] AS velo_b_window_sms_cnt,
       (((coalesce(CASE WHEN isnan(data_mb_tm0) THEN 0.0 ELSE CAST(data_mb_tm0 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm1) THEN 0.0 ELSE CAST(data_mb_tm1 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm2) THEN 0.0 ELSE CAST(data_mb_tm2 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm4) THEN 0.0 ELSE CAST(data_mb_tm4 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm5) THEN 0.0 ELSE CAST(data_mb_tm5 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm6) THEN 0.0 ELSE CAST(data_mb_tm6 AS DOUBLE) END, 0.0) * -6) * 11 + (coalesce(CASE WHEN isnan(data_mb_tm7) THEN 0.0 ELSE CAST(data_mb_tm7 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm8) THEN 0.0 ELSE CAST(data_mb_tm8 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm9) THEN 0.0 ELSE CAST(data_mb_tm9 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm11) THEN 0.0 ELSE CAST(data_mb_tm11 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm12) THEN 0.0 ELSE CAST(data_mb_tm12 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm13) THEN 0.0 ELSE CAST(data_mb_tm13 AS DOUBLE) END, 0.0) * -6) * 9 + (coalesce(CASE WHEN isnan(data_mb_tm14) THEN 0.0 ELSE CAST(data_mb_tm14 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm15) THEN 0.0 ELSE CAST(data_mb_tm15 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm16) THEN 0.0 ELSE CAST(data_mb_tm16 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm18) THEN 0.0 ELSE CAST(data_mb_tm18 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm19) THEN 0.0 ELSE CAST(data_mb_tm19 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm20) THEN 0.0 ELSE CAST(data_mb_tm20 AS DOUBLE) END, 0.0) * -6) * 7 + (coalesce(CASE WHEN isnan(data_mb_tm21) THEN 0.0 ELSE CAST(data_mb_tm21 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm22) THEN 0.0 ELSE CAST(data_mb_tm22 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm23) THEN 0.0 ELSE CAST(data_mb_tm23 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm25) THEN 0.0 ELSE CAST(data_mb_tm25 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm26) THEN 0.0 ELSE CAST(data_mb_tm26 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm27) THEN 0.0 ELSE CAST(data_mb_tm27 AS DOUBLE) END, 0.0) * -6) * 5 + (coalesce(CASE WHEN isnan(data_mb_tm28) THEN 0.0 ELSE CAST(data_mb_tm28 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm29) THEN 0.0 ELSE CAST(data_mb_tm29 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm30) THEN 0.0 ELSE CAST(data_mb_tm30 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm32) THEN 0.0 ELSE CAST(data_mb_tm32 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm33) THEN 0.0 ELSE CAST(data_mb_tm33 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm34) THEN 0.0 ELSE CAST(data_mb_tm34 AS DOUBLE) END, 0.0) * -6) * 3 + (coalesce(CASE WHEN isnan(data_mb_tm35) THEN 0.0 ELSE CAST(data_mb_tm35 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm36) THEN 0.0 ELSE CAST(data_mb_tm36 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm37) THEN 0.0 ELSE CAST(data_mb_tm37 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm39) THEN 0.0 ELSE CAST(data_mb_tm39 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm40) THEN 0.0 ELSE CAST(data_mb_tm40 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm41) THEN 0.0 ELSE CAST(data_mb_tm41 AS DOUBLE) END, 0.0) * -6) * 1 + (coalesce(CASE WHEN isnan(data_mb_tm42) THEN 0.0 ELSE CAST(data_mb_tm42 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm43) THEN 0.0 ELSE CAST(data_mb_tm43 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm44) THEN 0.0 ELSE CAST(data_mb_tm44 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm46) THEN 0.0 ELSE CAST(data_mb_tm46 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm47) THEN 0.0 ELSE CAST(data_mb_tm47 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm48) THEN 0.0 ELSE CAST(data_mb_tm48 AS DOUBLE) END, 0.0) * -6) * -1 + (coalesce(CASE WHEN isnan(data_mb_tm49) THEN 0.0 ELSE CAST(data_mb_tm49 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm50) THEN 0.0 ELSE CAST(data_mb_tm50 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm51) THEN 0.0 ELSE CAST(data_mb_tm51 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm53) THEN 0.0 ELSE CAST(data_mb_tm53 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm54) THEN 0.0 ELSE CAST(data_mb_tm54 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm55) THEN 0.0 ELSE CAST(data_mb_tm55 AS DOUBLE) END, 0.0) * -6) * -3 + (coalesce(CASE WHEN isnan(data_mb_tm56) THEN 0.0 ELSE CAST(data_mb_tm56 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm57) THEN 0.0 ELSE CAST(data_mb_tm57 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm58) THEN 0.0 ELSE CAST(data_mb_tm58 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm60) THEN 0.0 ELSE CAST(data_mb_tm60 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm61) THEN 0.0 ELSE CAST(data_mb_tm61 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm62) THEN 0.0 ELSE CAST(data_mb_tm62 AS DOUBLE) END, 0.0) * -6) * -5 + (coalesce(CASE WHEN isnan(data_mb_tm63) THEN 0.0 ELSE CAST(data_mb_tm63 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm64) THEN 0.0 ELSE CAST(data_mb_tm64 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm65) THEN 0.0 ELSE CAST(data_mb_tm65 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm67) THEN 0.0 ELSE CAST(data_mb_tm67 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm68) THEN 0.0 ELSE CAST(data_mb_tm68 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm69) THEN 0.0 ELSE CAST(data_mb_tm69 AS DOUBLE) END, 0.0) * -6) * -7 + (coalesce(CASE WHEN isnan(data_mb_tm70) THEN 0.0 ELSE CAST(data_mb_tm70 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm71) THEN 0.0 ELSE CAST(data_mb_tm71 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm72) THEN 0.0 ELSE CAST(data_mb_tm72 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm74) THEN 0.0 ELSE CAST(data_mb_tm74 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm75) THEN 0.0 ELSE CAST(data_mb_tm75 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm76) THEN 0.0 ELSE CAST(data_mb_tm76 AS DOUBLE) END, 0.0) * -6) * -9 + (coalesce(CASE WHEN isnan(data_mb_tm77) THEN 0.0 ELSE CAST(data_mb_tm77 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm78) THEN 0.0 ELSE CAST(data_mb_tm78 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm79) THEN 0.0 ELSE CAST(data_mb_tm79 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm81) THEN 0.0 ELSE CAST(data_mb_tm81 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm82) THEN 0.0 ELSE CAST(data_mb_tm82 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm83) THEN 0.0 ELSE CAST(data_mb_tm83 AS DOUBLE) END, 0.0) * -6) * -11)) / 16016.0 AS accel_m_window_data_mb,
       (((coalesce(CASE WHEN isnan(voice_min_tm0) THEN 0.0 ELSE CAST(voice_min_tm0 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm1) THEN 0.0 ELSE CAST(voice_min_tm1 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm2) THEN 0.0 ELSE CAST(voice_min_tm2 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm4) THEN 0.0 ELSE CAST(voice_min_tm4 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm5) THEN 0.0 ELSE CAST(voice_min_tm5 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm6) THEN 0.0 ELSE CAST(voice_min_tm6 AS DOUBLE) END, 0.0) * -6) * 11 + (coalesce(CASE WHEN isnan(voice_min_tm7) THEN 0.0 ELSE CAST(voice_min_tm7 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm8) THEN 0.0 ELSE CAST(voice_min_tm8 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm9) THEN 0.0 ELSE CAST(voice_min_tm9 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm11) THEN 0.0 ELSE CAST(voice_min_tm11 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm12) THEN 0.0 ELSE CAST(voice_min_tm12 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm13) THEN 0.0 ELSE CAST(voice_min_tm13 AS DOUBLE) END, 0.0) * -6) * 9 + (coalesce(CASE WHEN isnan(voice_min_tm14) THEN 0.0 ELSE CAST(voice_min_tm14 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm15) THEN 0.0 ELSE CAST(voice_min_tm15 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm16) THEN 0.0 ELSE CAST(voice_min_tm16 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm18) THEN 0.0 ELSE CAST(voice_min_tm18 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm19) THEN 0.0 ELSE CAST(voice_min_tm19 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm20) THEN 0.0 ELSE CAST(voice_min_tm20 AS DOUBLE) END, 0.0) * -6) * 7 + (coalesce(CASE WHEN isnan(voice_min_tm21) THEN 0.0 ELSE CAST(voice_min_tm21 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm22) THEN 0.0 ELSE CAST(voice_min_tm22 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm23) THEN 0.0 ELSE CAST(voice_min_tm23 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm25) THEN 0.0 ELSE CAST(voice_min_tm25 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm26) THEN 0.0 ELSE CAST(voice_min_tm26 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm27) THEN 0.0 ELSE CAST(voice_min_tm27 AS DOUBLE) END, 0.0) * -6) * 5 + (coalesce(CASE WHEN isnan(voice_min_tm28) THEN 0.0 ELSE CAST(voice_min_tm28 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm29) THEN 0.0 ELSE CAST(voice_min_tm29 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm30) THEN 0.0 ELSE CAST(voice_min_tm30 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm32) THEN 0.0 ELSE CAST(voice_min_tm32 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm33) THEN 0.0 ELSE CAST(voice_min_tm33 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm34) THEN 0.0 ELSE CAST(voice_min_tm34 AS DOUBLE) END, 0.0) * -6) * 3 + (coalesce(CASE WHEN isnan(voice_min_tm35) THEN 0.0 ELSE CAST(voice_min_tm35 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm36) THEN 0.0 ELSE CAST(voice_min_tm36 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm37) THEN 0.0 ELSE CAST(voice_min_tm37 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm39) THEN 0.0 ELSE CAST(voice_min_tm39 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm40) THEN 0.0 ELSE CAST(voice_min_tm40 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm41) THEN 0.0 ELSE CAST(voice_min_tm41 AS DOUBLE) END, 0.0) * -6) * 1 + (coalesce(CASE WHEN isnan(voice_min_tm42) THEN 0.0 ELSE CAST(voice_min_tm42 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm43) THEN 0.0 ELSE CAST(voice_min_tm43 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm44) THEN 0.0 ELSE CAST(voice_min_tm44 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm46) THEN 0.0 ELSE CAST(voice_min_tm46 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm47) THEN 0.0 ELSE CAST(voice_min_tm47 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm48) THEN 0.0 ELSE CAST(voice_min_tm48 AS DOUBLE) END, 0.0) * -6) * -1 + (coalesce(CASE WHEN isnan(voice_min_tm49) THEN 0.0 ELSE CAST(voice_min_tm49 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm50) THEN 0.0 ELSE CAST(voice_min_tm50 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm51) THEN 0.0 ELSE CAST(voice_min_tm51 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm53) THEN 0.0 ELSE CAST(voice_min_tm53 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm54) THEN 0.0 ELSE CAST(voice_min_tm54 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm55) THEN 0.0 ELSE CAST(voice_min_tm55 AS DOUBLE) END, 0.0) * -6) * -3 + (coalesce(CASE WHEN isnan(voice_min_tm56) THEN 0.0 ELSE CAST(voice_min_tm56 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm57) THEN 0.0 ELSE CAST(voice_min_tm57 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm58) THEN 0.0 ELSE CAST(voice_min_tm58 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm60) THEN 0.0 ELSE CAST(voice_min_tm60 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm61) THEN 0.0 ELSE CAST(voice_min_tm61 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm62) THEN 0.0 ELSE CAST(voice_min_tm62 AS DOUBLE) END, 0.0) * -6) * -5 + (coalesce(CASE WHEN isnan(voice_min_tm63) THEN 0.0 ELSE CAST(voice_min_tm63 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm64) THEN 0.0 ELSE CAST(voice_min_tm64 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm65) THEN 0.0 ELSE CAST(voice_min_tm65 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm67) THEN 0.0 ELSE CAST(voice_min_tm67 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm68) THEN 0.0 ELSE CAST(voice_min_tm68 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm69) THEN 0.0 ELSE CAST(voice_min_tm69 AS DOUBLE) END, 0.0) * -6) * -7 + (coalesce(CASE WHEN isnan(voice_min_tm70) THEN 0.0 ELSE CAST(voice_min_tm70 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm71) THEN 0.0 ELSE CAST(voice_min_tm71 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm72) THEN 0.0 ELSE CAST(voice_min_tm72 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm74) THEN 0.0 ELSE CAST(voice_min_tm74 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm75) THEN 0.0 ELSE CAST(voice_min_tm75 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm76) THEN 0.0 ELSE CAST(voice_min_tm76 AS DOUBLE) END, 0.0) * -6) * -9 + (coalesce(CASE WHEN isnan(voice_min_tm77) THEN 0.0 ELSE CAST(voice_min_tm77 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm78) THEN 0.0 ELSE CAST(voice_min_tm78 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm79) THEN 0.0 ELSE CAST(voice_min_tm79 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm81) THEN 0.0 ELSE CAST(voice_min_tm81 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm82) THEN 0.0 ELSE CAST(voice_min_tm82 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm83) THEN 0.0 ELSE CAST(voice_min_tm83 AS DOUBLE) END, 0.0) * -6) * -11)) / 16016.0 AS accel_m_window_voice_min,
       CAST(((coalesce(CAST(sms_cnt_tm0 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm1 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm2 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm4 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm5 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm6 AS BIGINT), 0) * -6) * 11 + (coalesce(CAST(sms_cnt_tm7 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm8 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm9 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm11 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm12 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm13 AS BIGINT), 0) * -6) * 9 + (coalesce(CAST(sms_cnt_tm14 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm15 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm16 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm18 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm19 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm20 AS BIGINT), 0) * -6) * 7 + (coalesce(CAST(sms_cnt_tm21 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm22 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm23 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm25 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm26 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm27 AS BIGINT), 0) * -6) * 5 + (coalesce(CAST(sms_cnt_tm28 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm29 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm30 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm32 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm33 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm34 AS BIGINT), 0) * -6) * 3 + (coalesce(CAST(sms_cnt_tm35 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm36 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm37 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm39 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm40 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm41 AS BIGINT), 0) * -6) * 1 + (coalesce(CAST(sms_cnt_tm42 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm43 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm44 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm46 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm47 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm48 AS BIGINT), 0) * -6) * -1 + (coalesce(CAST(sms_cnt_tm49 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm50 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm51 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm53 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm54 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm55 AS BIGINT), 0) * -6) * -3 + (coalesce(CAST(sms_cnt_tm56 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm57 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm58 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm60 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm61 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm62 AS BIGINT), 0) * -6) * -5 + (coalesce(CAST(sms_cnt_tm63 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm64 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm65 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm67 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm68 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm69 AS BIGINT), 0) * -6) * -7 + (coalesce(CAST(sms_cnt_tm70 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm71 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm72 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm74 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm75 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm76 AS BIGINT), 0) * -6) * -9 + (coalesce(CAST(sms_cnt_tm77 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm78 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm79 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm81 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm82 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm83 AS BIGINT), 0) * -6) * -11) AS DOUBLE) / 16016.0 AS accel_m_window_sms_cnt,
       ((((coalesce(CASE WHEN isnan(data_mb_tm0) THEN 0.0 ELSE CAST(data_mb_tm0 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm1) THEN 0.0 ELSE CAST(data_mb_tm1 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm2) THEN 0.0 ELSE CAST(data_mb_tm2 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm4) THEN 0.0 ELSE CAST(data_mb_tm4 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm5) THEN 0.0 ELSE CAST(data_mb_tm5 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm6) THEN 0.0 ELSE CAST(data_mb_tm6 AS DOUBLE) END, 0.0) * -6) + (coalesce(CASE WHEN isnan(data_mb_tm7) THEN 0.0 ELSE CAST(data_mb_tm7 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm8) THEN 0.0 ELSE CAST(data_mb_tm8 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm9) THEN 0.0 ELSE CAST(data_mb_tm9 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm11) THEN 0.0 ELSE CAST(data_mb_tm11 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm12) THEN 0.0 ELSE CAST(data_mb_tm12 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm13) THEN 0.0 ELSE CAST(data_mb_tm13 AS DOUBLE) END, 0.0) * -6) + (coalesce(CASE WHEN isnan(data_mb_tm14) THEN 0.0 ELSE CAST(data_mb_tm14 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm15) THEN 0.0 ELSE CAST(data_mb_tm15 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm16) THEN 0.0 ELSE CAST(data_mb_tm16 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm18) THEN 0.0 ELSE CAST(data_mb_tm18 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm19) THEN 0.0 ELSE CAST(data_mb_tm19 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm20) THEN 0.0 ELSE CAST(data_mb_tm20 AS DOUBLE) END, 0.0) * -6) + (coalesce(CASE WHEN isnan(data_mb_tm21) THEN 0.0 ELSE CAST(data_mb_tm21 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm22) THEN 0.0 ELSE CAST(data_mb_tm22 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm23) THEN 0.0 ELSE CAST(data_mb_tm23 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm25) THEN 0.0 ELSE CAST(data_mb_tm25 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm26) THEN 0.0 ELSE CAST(data_mb_tm26 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm27) THEN 0.0 ELSE CAST(data_mb_tm27 AS DOUBLE) END, 0.0) * -6) + (coalesce(CASE WHEN isnan(data_mb_tm28) THEN 0.0 ELSE CAST(data_mb_tm28 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm29) THEN 0.0 ELSE CAST(data_mb_tm29 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm30) THEN 0.0 ELSE CAST(data_mb_tm30 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm32) THEN 0.0 ELSE CAST(data_mb_tm32 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm33) THEN 0.0 ELSE CAST(data_mb_tm33 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm34) THEN 0.0 ELSE CAST(data_mb_tm34 AS DOUBLE) END, 0.0) * -6) + (coalesce(CASE WHEN isnan(data_mb_tm35) THEN 0.0 ELSE CAST(data_mb_tm35 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm36) THEN 0.0 ELSE CAST(data_mb_tm36 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm37) THEN 0.0 ELSE CAST(data_mb_tm37 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm39) THEN 0.0 ELSE CAST(data_mb_tm39 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm40) THEN 0.0 ELSE CAST(data_mb_tm40 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm41) THEN 0.0 ELSE CAST(data_mb_tm41 AS DOUBLE) END, 0.0) * -6) + (coalesce(CASE WHEN isnan(data_mb_tm42) THEN 0.0 ELSE CAST(data_mb_tm42 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm43) THEN 0.0 ELSE CAST(data_mb_tm43 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm44) THEN 0.0 ELSE CAST(data_mb_tm44 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm46) THEN 0.0 ELSE CAST(data_mb_tm46 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm47) THEN 0.0 ELSE CAST(data_mb_tm47 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm48) THEN 0.0 ELSE CAST(data_mb_tm48 AS DOUBLE) END, 0.0) * -6) + (coalesce(CASE WHEN isnan(data_mb_tm49) THEN 0.0 ELSE CAST(data_mb_tm49 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm50) THEN 0.0 ELSE CAST(data_mb_tm50 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm51) THEN 0.0 ELSE CAST(data_mb_tm51 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm53) THEN 0.0 ELSE CAST(data_mb_tm53 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm54) THEN 0.0 ELSE CAST(data_mb_tm54 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm55) THEN 0.0 ELSE CAST(data_mb_tm55 AS DOUBLE) END, 0.0) * -6) + (coalesce(CASE WHEN isnan(data_mb_tm56) THEN 0.0 ELSE CAST(data_mb_tm56 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm57) THEN 0.0 ELSE CAST(data_mb_tm57 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm58) THEN 0.0 ELSE CAST(data_mb_tm58 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm60) THEN 0.0 ELSE CAST(data_mb_tm60 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm61) THEN 0.0 ELSE CAST(data_mb_tm61 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm62) THEN 0.0 ELSE CAST(data_mb_tm62 AS DOUBLE) END, 0.0) * -6) + (coalesce(CASE WHEN isnan(data_mb_tm63) THEN 0.0 ELSE CAST(data_mb_tm63 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm64) THEN 0.0 ELSE CAST(data_mb_tm64 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm65) THEN 0.0 ELSE CAST(data_mb_tm65 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm67) THEN 0.0 ELSE CAST(data_mb_tm67 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm68) THEN 0.0 ELSE CAST(data_mb_tm68 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm69) THEN 0.0 ELSE CAST(data_mb_tm69 AS DOUBLE) END, 0.0) * -6) + (coalesce(CASE WHEN isnan(data_mb_tm70) THEN 0.0 ELSE CAST(data_mb_tm70 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm71) THEN 0.0 ELSE CAST(data_mb_tm71 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm72) THEN 0.0 ELSE CAST(data_mb_tm72 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm74) THEN 0.0 ELSE CAST(data_mb_tm74 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm75) THEN 0.0 ELSE CAST(data_mb_tm75 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm76) THEN 0.0 ELSE CAST(data_mb_tm76 AS DOUBLE) END, 0.0) * -6) + (coalesce(CASE WHEN isnan(data_mb_tm77) THEN 0.0 ELSE CAST(data_mb_tm77 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm78) THEN 0.0 ELSE CAST(data_mb_tm78 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm79) THEN 0.0 ELSE CAST(data_mb_tm79 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm81) THEN 0.0 ELSE CAST(data_mb_tm81 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm82) THEN 0.0 ELSE CAST(data_mb_tm82 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm83) THEN 0.0 ELSE CAST(data_mb_tm83 AS DOUBLE) END, 0.0) * -6)) * 572 - ((coalesce(CASE WHEN isnan(data_mb_tm0) THEN 0.0 ELSE CAST(data_mb_tm0 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm1) THEN 0.0 ELSE CAST(data_mb_tm1 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm2) THEN 0.0 ELSE CAST(data_mb_tm2 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm4) THEN 0.0 ELSE CAST(data_mb_tm4 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm5) THEN 0.0 ELSE CAST(data_mb_tm5 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm6) THEN 0.0 ELSE CAST(data_mb_tm6 AS DOUBLE) END, 0.0) * -6) * 11 + (coalesce(CASE WHEN isnan(data_mb_tm7) THEN 0.0 ELSE CAST(data_mb_tm7 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm8) THEN 0.0 ELSE CAST(data_mb_tm8 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm9) THEN 0.0 ELSE CAST(data_mb_tm9 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm11) THEN 0.0 ELSE CAST(data_mb_tm11 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm12) THEN 0.0 ELSE CAST(data_mb_tm12 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm13) THEN 0.0 ELSE CAST(data_mb_tm13 AS DOUBLE) END, 0.0) * -6) * 9 + (coalesce(CASE WHEN isnan(data_mb_tm14) THEN 0.0 ELSE CAST(data_mb_tm14 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm15) THEN 0.0 ELSE CAST(data_mb_tm15 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm16) THEN 0.0 ELSE CAST(data_mb_tm16 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm18) THEN 0.0 ELSE CAST(data_mb_tm18 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm19) THEN 0.0 ELSE CAST(data_mb_tm19 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm20) THEN 0.0 ELSE CAST(data_mb_tm20 AS DOUBLE) END, 0.0) * -6) * 7 + (coalesce(CASE WHEN isnan(data_mb_tm21) THEN 0.0 ELSE CAST(data_mb_tm21 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm22) THEN 0.0 ELSE CAST(data_mb_tm22 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm23) THEN 0.0 ELSE CAST(data_mb_tm23 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm25) THEN 0.0 ELSE CAST(data_mb_tm25 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm26) THEN 0.0 ELSE CAST(data_mb_tm26 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm27) THEN 0.0 ELSE CAST(data_mb_tm27 AS DOUBLE) END, 0.0) * -6) * 5 + (coalesce(CASE WHEN isnan(data_mb_tm28) THEN 0.0 ELSE CAST(data_mb_tm28 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm29) THEN 0.0 ELSE CAST(data_mb_tm29 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm30) THEN 0.0 ELSE CAST(data_mb_tm30 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm32) THEN 0.0 ELSE CAST(data_mb_tm32 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm33) THEN 0.0 ELSE CAST(data_mb_tm33 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm34) THEN 0.0 ELSE CAST(data_mb_tm34 AS DOUBLE) END, 0.0) * -6) * 3 + (coalesce(CASE WHEN isnan(data_mb_tm35) THEN 0.0 ELSE CAST(data_mb_tm35 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm36) THEN 0.0 ELSE CAST(data_mb_tm36 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm37) THEN 0.0 ELSE CAST(data_mb_tm37 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm39) THEN 0.0 ELSE CAST(data_mb_tm39 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm40) THEN 0.0 ELSE CAST(data_mb_tm40 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm41) THEN 0.0 ELSE CAST(data_mb_tm41 AS DOUBLE) END, 0.0) * -6) * 1 + (coalesce(CASE WHEN isnan(data_mb_tm42) THEN 0.0 ELSE CAST(data_mb_tm42 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm43) THEN 0.0 ELSE CAST(data_mb_tm43 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm44) THEN 0.0 ELSE CAST(data_mb_tm44 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm46) THEN 0.0 ELSE CAST(data_mb_tm46 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm47) THEN 0.0 ELSE CAST(data_mb_tm47 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm48) THEN 0.0 ELSE CAST(data_mb_tm48 AS DOUBLE) END, 0.0) * -6) * -1 + (coalesce(CASE WHEN isnan(data_mb_tm49) THEN 0.0 ELSE CAST(data_mb_tm49 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm50) THEN 0.0 ELSE CAST(data_mb_tm50 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm51) THEN 0.0 ELSE CAST(data_mb_tm51 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm53) THEN 0.0 ELSE CAST(data_mb_tm53 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm54) THEN 0.0 ELSE CAST(data_mb_tm54 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm55) THEN 0.0 ELSE CAST(data_mb_tm55 AS DOUBLE) END, 0.0) * -6) * -3 + (coalesce(CASE WHEN isnan(data_mb_tm56) THEN 0.0 ELSE CAST(data_mb_tm56 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm57) THEN 0.0 ELSE CAST(data_mb_tm57 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm58) THEN 0.0 ELSE CAST(data_mb_tm58 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm60) THEN 0.0 ELSE CAST(data_mb_tm60 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm61) THEN 0.0 ELSE CAST(data_mb_tm61 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm62) THEN 0.0 ELSE CAST(data_mb_tm62 AS DOUBLE) END, 0.0) * -6) * -5 + (coalesce(CASE WHEN isnan(data_mb_tm63) THEN 0.0 ELSE CAST(data_mb_tm63 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm64) THEN 0.0 ELSE CAST(data_mb_tm64 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm65) THEN 0.0 ELSE CAST(data_mb_tm65 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm67) THEN 0.0 ELSE CAST(data_mb_tm67 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm68) THEN 0.0 ELSE CAST(data_mb_tm68 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm69) THEN 0.0 ELSE CAST(data_mb_tm69 AS DOUBLE) END, 0.0) * -6) * -7 + (coalesce(CASE WHEN isnan(data_mb_tm70) THEN 0.0 ELSE CAST(data_mb_tm70 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm71) THEN 0.0 ELSE CAST(data_mb_tm71 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm72) THEN 0.0 ELSE CAST(data_mb_tm72 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm74) THEN 0.0 ELSE CAST(data_mb_tm74 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm75) THEN 0.0 ELSE CAST(data_mb_tm75 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm76) THEN 0.0 ELSE CAST(data_mb_tm76 AS DOUBLE) END, 0.0) * -6) * -9 + (coalesce(CASE WHEN isnan(data_mb_tm77) THEN 0.0 ELSE CAST(data_mb_tm77 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(data_mb_tm78) THEN 0.0 ELSE CAST(data_mb_tm78 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(data_mb_tm79) THEN 0.0 ELSE CAST(data_mb_tm79 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(data_mb_tm81) THEN 0.0 ELSE CAST(data_mb_tm81 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(data_mb_tm82) THEN 0.0 ELSE CAST(data_mb_tm82 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(data_mb_tm83) THEN 0.0 ELSE CAST(data_mb_tm83 AS DOUBLE) END, 0.0) * -6) * -11) * 156)) / 384384.0 AS accel_b_window_data_mb,
       ((((coalesce(CASE WHEN isnan(voice_min_tm0) THEN 0.0 ELSE CAST(voice_min_tm0 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm1) THEN 0.0 ELSE CAST(voice_min_tm1 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm2) THEN 0.0 ELSE CAST(voice_min_tm2 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm4) THEN 0.0 ELSE CAST(voice_min_tm4 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm5) THEN 0.0 ELSE CAST(voice_min_tm5 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm6) THEN 0.0 ELSE CAST(voice_min_tm6 AS DOUBLE) END, 0.0) * -6) + (coalesce(CASE WHEN isnan(voice_min_tm7) THEN 0.0 ELSE CAST(voice_min_tm7 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm8) THEN 0.0 ELSE CAST(voice_min_tm8 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm9) THEN 0.0 ELSE CAST(voice_min_tm9 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm11) THEN 0.0 ELSE CAST(voice_min_tm11 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm12) THEN 0.0 ELSE CAST(voice_min_tm12 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm13) THEN 0.0 ELSE CAST(voice_min_tm13 AS DOUBLE) END, 0.0) * -6) + (coalesce(CASE WHEN isnan(voice_min_tm14) THEN 0.0 ELSE CAST(voice_min_tm14 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm15) THEN 0.0 ELSE CAST(voice_min_tm15 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm16) THEN 0.0 ELSE CAST(voice_min_tm16 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm18) THEN 0.0 ELSE CAST(voice_min_tm18 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm19) THEN 0.0 ELSE CAST(voice_min_tm19 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm20) THEN 0.0 ELSE CAST(voice_min_tm20 AS DOUBLE) END, 0.0) * -6) + (coalesce(CASE WHEN isnan(voice_min_tm21) THEN 0.0 ELSE CAST(voice_min_tm21 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm22) THEN 0.0 ELSE CAST(voice_min_tm22 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm23) THEN 0.0 ELSE CAST(voice_min_tm23 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm25) THEN 0.0 ELSE CAST(voice_min_tm25 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm26) THEN 0.0 ELSE CAST(voice_min_tm26 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm27) THEN 0.0 ELSE CAST(voice_min_tm27 AS DOUBLE) END, 0.0) * -6) + (coalesce(CASE WHEN isnan(voice_min_tm28) THEN 0.0 ELSE CAST(voice_min_tm28 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm29) THEN 0.0 ELSE CAST(voice_min_tm29 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm30) THEN 0.0 ELSE CAST(voice_min_tm30 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm32) THEN 0.0 ELSE CAST(voice_min_tm32 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm33) THEN 0.0 ELSE CAST(voice_min_tm33 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm34) THEN 0.0 ELSE CAST(voice_min_tm34 AS DOUBLE) END, 0.0) * -6) + (coalesce(CASE WHEN isnan(voice_min_tm35) THEN 0.0 ELSE CAST(voice_min_tm35 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm36) THEN 0.0 ELSE CAST(voice_min_tm36 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm37) THEN 0.0 ELSE CAST(voice_min_tm37 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm39) THEN 0.0 ELSE CAST(voice_min_tm39 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm40) THEN 0.0 ELSE CAST(voice_min_tm40 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm41) THEN 0.0 ELSE CAST(voice_min_tm41 AS DOUBLE) END, 0.0) * -6) + (coalesce(CASE WHEN isnan(voice_min_tm42) THEN 0.0 ELSE CAST(voice_min_tm42 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm43) THEN 0.0 ELSE CAST(voice_min_tm43 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm44) THEN 0.0 ELSE CAST(voice_min_tm44 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm46) THEN 0.0 ELSE CAST(voice_min_tm46 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm47) THEN 0.0 ELSE CAST(voice_min_tm47 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm48) THEN 0.0 ELSE CAST(voice_min_tm48 AS DOUBLE) END, 0.0) * -6) + (coalesce(CASE WHEN isnan(voice_min_tm49) THEN 0.0 ELSE CAST(voice_min_tm49 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm50) THEN 0.0 ELSE CAST(voice_min_tm50 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm51) THEN 0.0 ELSE CAST(voice_min_tm51 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm53) THEN 0.0 ELSE CAST(voice_min_tm53 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm54) THEN 0.0 ELSE CAST(voice_min_tm54 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm55) THEN 0.0 ELSE CAST(voice_min_tm55 AS DOUBLE) END, 0.0) * -6) + (coalesce(CASE WHEN isnan(voice_min_tm56) THEN 0.0 ELSE CAST(voice_min_tm56 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm57) THEN 0.0 ELSE CAST(voice_min_tm57 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm58) THEN 0.0 ELSE CAST(voice_min_tm58 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm60) THEN 0.0 ELSE CAST(voice_min_tm60 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm61) THEN 0.0 ELSE CAST(voice_min_tm61 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm62) THEN 0.0 ELSE CAST(voice_min_tm62 AS DOUBLE) END, 0.0) * -6) + (coalesce(CASE WHEN isnan(voice_min_tm63) THEN 0.0 ELSE CAST(voice_min_tm63 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm64) THEN 0.0 ELSE CAST(voice_min_tm64 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm65) THEN 0.0 ELSE CAST(voice_min_tm65 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm67) THEN 0.0 ELSE CAST(voice_min_tm67 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm68) THEN 0.0 ELSE CAST(voice_min_tm68 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm69) THEN 0.0 ELSE CAST(voice_min_tm69 AS DOUBLE) END, 0.0) * -6) + (coalesce(CASE WHEN isnan(voice_min_tm70) THEN 0.0 ELSE CAST(voice_min_tm70 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm71) THEN 0.0 ELSE CAST(voice_min_tm71 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm72) THEN 0.0 ELSE CAST(voice_min_tm72 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm74) THEN 0.0 ELSE CAST(voice_min_tm74 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm75) THEN 0.0 ELSE CAST(voice_min_tm75 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm76) THEN 0.0 ELSE CAST(voice_min_tm76 AS DOUBLE) END, 0.0) * -6) + (coalesce(CASE WHEN isnan(voice_min_tm77) THEN 0.0 ELSE CAST(voice_min_tm77 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm78) THEN 0.0 ELSE CAST(voice_min_tm78 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm79) THEN 0.0 ELSE CAST(voice_min_tm79 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm81) THEN 0.0 ELSE CAST(voice_min_tm81 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm82) THEN 0.0 ELSE CAST(voice_min_tm82 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm83) THEN 0.0 ELSE CAST(voice_min_tm83 AS DOUBLE) END, 0.0) * -6)) * 572 - ((coalesce(CASE WHEN isnan(voice_min_tm0) THEN 0.0 ELSE CAST(voice_min_tm0 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm1) THEN 0.0 ELSE CAST(voice_min_tm1 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm2) THEN 0.0 ELSE CAST(voice_min_tm2 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm4) THEN 0.0 ELSE CAST(voice_min_tm4 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm5) THEN 0.0 ELSE CAST(voice_min_tm5 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm6) THEN 0.0 ELSE CAST(voice_min_tm6 AS DOUBLE) END, 0.0) * -6) * 11 + (coalesce(CASE WHEN isnan(voice_min_tm7) THEN 0.0 ELSE CAST(voice_min_tm7 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm8) THEN 0.0 ELSE CAST(voice_min_tm8 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm9) THEN 0.0 ELSE CAST(voice_min_tm9 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm11) THEN 0.0 ELSE CAST(voice_min_tm11 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm12) THEN 0.0 ELSE CAST(voice_min_tm12 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm13) THEN 0.0 ELSE CAST(voice_min_tm13 AS DOUBLE) END, 0.0) * -6) * 9 + (coalesce(CASE WHEN isnan(voice_min_tm14) THEN 0.0 ELSE CAST(voice_min_tm14 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm15) THEN 0.0 ELSE CAST(voice_min_tm15 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm16) THEN 0.0 ELSE CAST(voice_min_tm16 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm18) THEN 0.0 ELSE CAST(voice_min_tm18 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm19) THEN 0.0 ELSE CAST(voice_min_tm19 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm20) THEN 0.0 ELSE CAST(voice_min_tm20 AS DOUBLE) END, 0.0) * -6) * 7 + (coalesce(CASE WHEN isnan(voice_min_tm21) THEN 0.0 ELSE CAST(voice_min_tm21 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm22) THEN 0.0 ELSE CAST(voice_min_tm22 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm23) THEN 0.0 ELSE CAST(voice_min_tm23 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm25) THEN 0.0 ELSE CAST(voice_min_tm25 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm26) THEN 0.0 ELSE CAST(voice_min_tm26 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm27) THEN 0.0 ELSE CAST(voice_min_tm27 AS DOUBLE) END, 0.0) * -6) * 5 + (coalesce(CASE WHEN isnan(voice_min_tm28) THEN 0.0 ELSE CAST(voice_min_tm28 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm29) THEN 0.0 ELSE CAST(voice_min_tm29 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm30) THEN 0.0 ELSE CAST(voice_min_tm30 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm32) THEN 0.0 ELSE CAST(voice_min_tm32 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm33) THEN 0.0 ELSE CAST(voice_min_tm33 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm34) THEN 0.0 ELSE CAST(voice_min_tm34 AS DOUBLE) END, 0.0) * -6) * 3 + (coalesce(CASE WHEN isnan(voice_min_tm35) THEN 0.0 ELSE CAST(voice_min_tm35 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm36) THEN 0.0 ELSE CAST(voice_min_tm36 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm37) THEN 0.0 ELSE CAST(voice_min_tm37 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm39) THEN 0.0 ELSE CAST(voice_min_tm39 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm40) THEN 0.0 ELSE CAST(voice_min_tm40 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm41) THEN 0.0 ELSE CAST(voice_min_tm41 AS DOUBLE) END, 0.0) * -6) * 1 + (coalesce(CASE WHEN isnan(voice_min_tm42) THEN 0.0 ELSE CAST(voice_min_tm42 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm43) THEN 0.0 ELSE CAST(voice_min_tm43 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm44) THEN 0.0 ELSE CAST(voice_min_tm44 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm46) THEN 0.0 ELSE CAST(voice_min_tm46 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm47) THEN 0.0 ELSE CAST(voice_min_tm47 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm48) THEN 0.0 ELSE CAST(voice_min_tm48 AS DOUBLE) END, 0.0) * -6) * -1 + (coalesce(CASE WHEN isnan(voice_min_tm49) THEN 0.0 ELSE CAST(voice_min_tm49 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm50) THEN 0.0 ELSE CAST(voice_min_tm50 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm51) THEN 0.0 ELSE CAST(voice_min_tm51 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm53) THEN 0.0 ELSE CAST(voice_min_tm53 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm54) THEN 0.0 ELSE CAST(voice_min_tm54 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm55) THEN 0.0 ELSE CAST(voice_min_tm55 AS DOUBLE) END, 0.0) * -6) * -3 + (coalesce(CASE WHEN isnan(voice_min_tm56) THEN 0.0 ELSE CAST(voice_min_tm56 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm57) THEN 0.0 ELSE CAST(voice_min_tm57 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm58) THEN 0.0 ELSE CAST(voice_min_tm58 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm60) THEN 0.0 ELSE CAST(voice_min_tm60 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm61) THEN 0.0 ELSE CAST(voice_min_tm61 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm62) THEN 0.0 ELSE CAST(voice_min_tm62 AS DOUBLE) END, 0.0) * -6) * -5 + (coalesce(CASE WHEN isnan(voice_min_tm63) THEN 0.0 ELSE CAST(voice_min_tm63 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm64) THEN 0.0 ELSE CAST(voice_min_tm64 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm65) THEN 0.0 ELSE CAST(voice_min_tm65 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm67) THEN 0.0 ELSE CAST(voice_min_tm67 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm68) THEN 0.0 ELSE CAST(voice_min_tm68 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm69) THEN 0.0 ELSE CAST(voice_min_tm69 AS DOUBLE) END, 0.0) * -6) * -7 + (coalesce(CASE WHEN isnan(voice_min_tm70) THEN 0.0 ELSE CAST(voice_min_tm70 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm71) THEN 0.0 ELSE CAST(voice_min_tm71 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm72) THEN 0.0 ELSE CAST(voice_min_tm72 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm74) THEN 0.0 ELSE CAST(voice_min_tm74 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm75) THEN 0.0 ELSE CAST(voice_min_tm75 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm76) THEN 0.0 ELSE CAST(voice_min_tm76 AS DOUBLE) END, 0.0) * -6) * -9 + (coalesce(CASE WHEN isnan(voice_min_tm77) THEN 0.0 ELSE CAST(voice_min_tm77 AS DOUBLE) END, 0.0) * 6 + coalesce(CASE WHEN isnan(voice_min_tm78) THEN 0.0 ELSE CAST(voice_min_tm78 AS DOUBLE) END, 0.0) * 4 + coalesce(CASE WHEN isnan(voice_min_tm79) THEN 0.0 ELSE CAST(voice_min_tm79 AS DOUBLE) END, 0.0) * 2 + coalesce(CASE WHEN isnan(voice_min_tm81) THEN 0.0 ELSE CAST(voice_min_tm81 AS DOUBLE) END, 0.0) * -2 + coalesce(CASE WHEN isnan(voice_min_tm82) THEN 0.0 ELSE CAST(voice_min_tm82 AS DOUBLE) END, 0.0) * -4 + coalesce(CASE WHEN isnan(voice_min_tm83) THEN 0.0 ELSE CAST(voice_min_tm83 AS DOUBLE) END, 0.0) * -6) * -11) * 156)) / 384384.0 AS accel_b_window_voice_min,
       CAST((((coalesce(CAST(sms_cnt_tm0 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm1 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm2 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm4 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm5 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm6 AS BIGINT), 0) * -6) + (coalesce(CAST(sms_cnt_tm7 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm8 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm9 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm11 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm12 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm13 AS BIGINT), 0) * -6) + (coalesce(CAST(sms_cnt_tm14 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm15 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm16 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm18 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm19 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm20 AS BIGINT), 0) * -6) + (coalesce(CAST(sms_cnt_tm21 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm22 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm23 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm25 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm26 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm27 AS BIGINT), 0) * -6) + (coalesce(CAST(sms_cnt_tm28 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm29 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm30 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm32 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm33 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm34 AS BIGINT), 0) * -6) + (coalesce(CAST(sms_cnt_tm35 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm36 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm37 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm39 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm40 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm41 AS BIGINT), 0) * -6) + (coalesce(CAST(sms_cnt_tm42 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm43 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm44 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm46 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm47 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm48 AS BIGINT), 0) * -6) + (coalesce(CAST(sms_cnt_tm49 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm50 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm51 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm53 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm54 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm55 AS BIGINT), 0) * -6) + (coalesce(CAST(sms_cnt_tm56 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm57 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm58 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm60 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm61 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm62 AS BIGINT), 0) * -6) + (coalesce(CAST(sms_cnt_tm63 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm64 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm65 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm67 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm68 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm69 AS BIGINT), 0) * -6) + (coalesce(CAST(sms_cnt_tm70 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm71 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm72 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm74 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm75 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm76 AS BIGINT), 0) * -6) + (coalesce(CAST(sms_cnt_tm77 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm78 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm79 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm81 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm82 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm83 AS BIGINT), 0) * -6)) * 572 - ((coalesce(CAST(sms_cnt_tm0 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm1 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm2 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm4 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm5 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm6 AS BIGINT), 0) * -6) * 11 + (coalesce(CAST(sms_cnt_tm7 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm8 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm9 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm11 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm12 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm13 AS BIGINT), 0) * -6) * 9 + (coalesce(CAST(sms_cnt_tm14 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm15 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm16 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm18 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm19 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm20 AS BIGINT), 0) * -6) * 7 + (coalesce(CAST(sms_cnt_tm21 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm22 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm23 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm25 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm26 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm27 AS BIGINT), 0) * -6) * 5 + (coalesce(CAST(sms_cnt_tm28 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm29 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm30 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm32 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm33 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm34 AS BIGINT), 0) * -6) * 3 + (coalesce(CAST(sms_cnt_tm35 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm36 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm37 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm39 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm40 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm41 AS BIGINT), 0) * -6) * 1 + (coalesce(CAST(sms_cnt_tm42 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm43 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm44 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm46 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm47 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm48 AS BIGINT), 0) * -6) * -1 + (coalesce(CAST(sms_cnt_tm49 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm50 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm51 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm53 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm54 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm55 AS BIGINT), 0) * -6) * -3 + (coalesce(CAST(sms_cnt_tm56 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm57 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm58 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm60 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm61 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm62 AS BIGINT), 0) * -6) * -5 + (coalesce(CAST(sms_cnt_tm63 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm64 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm65 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm67 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm68 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm69 AS BIGINT), 0) * -6) * -7 + (coalesce(CAST(sms_cnt_tm70 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm71 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm72 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm74 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm75 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm76 AS BIGINT), 0) * -6) * -9 + (coalesce(CAST(sms_cnt_tm77 AS BIGINT), 0) * 6 + coalesce(CAST(sms_cnt_tm78 AS BIGINT), 0) * 4 + coalesce(CAST(sms_cnt_tm79 AS BIGINT), 0) * 2 + coalesce(CAST(sms_cnt_tm81 AS BIGINT), 0) * -2 + coalesce(CAST(sms_cnt_tm82 AS BIGINT), 0) * -4 + coalesce(CAST(sms_cnt_tm83 AS BIGINT), 0) * -6) * -11) * 156) AS DOUBLE) / 384384.0 AS accel_b_window_sms_cnt
FROM lags
