-- Mean and spread of newest-window velocity and acceleration per snapshot and measure.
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
    FROM (SELECT CAST(date_trunc('month', max(month_id)) AS DATE) AS a0 FROM revenue_monthly), range(0, 4) t(i)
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
),
feats AS (
    SELECT month_id, CAST((coalesce(CAST(rev_voice_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm2 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS v_rev_voice, CAST((coalesce(CAST(rev_sms_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm2 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS v_rev_sms, CAST((coalesce(CAST(rev_data_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm2 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS v_rev_data, CAST((coalesce(CAST(rev_vas_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm2 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS v_rev_vas, CAST((coalesce(CAST(rev_roaming_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm2 * 100 AS BIGINT), 0) * -2) AS DOUBLE) / 400.0 AS v_rev_roaming,
           CAST(((coalesce(CAST(rev_voice_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm2 * 100 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(rev_voice_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm6 * 100 AS BIGINT), 0) * -2) * -2) AS DOUBLE) / 1600.0 AS a_rev_voice, CAST(((coalesce(CAST(rev_sms_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm2 * 100 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(rev_sms_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm6 * 100 AS BIGINT), 0) * -2) * -2) AS DOUBLE) / 1600.0 AS a_rev_sms, CAST(((coalesce(CAST(rev_data_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm2 * 100 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(rev_data_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm6 * 100 AS BIGINT), 0) * -2) * -2) AS DOUBLE) / 1600.0 AS a_rev_data, CAST(((coalesce(CAST(rev_vas_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm2 * 100 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(rev_vas_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm6 * 100 AS BIGINT), 0) * -2) * -2) AS DOUBLE) / 1600.0 AS a_rev_vas, CAST(((coalesce(CAST(rev_roaming_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm2 * 100 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(rev_roaming_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm6 * 100 AS BIGINT), 0) * -2) * -2) AS DOUBLE) / 1600.0 AS a_rev_roaming,
           (coalesce(CAST(rev_voice_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm2 * 100 AS BIGINT), 0) * -2) AS nv_rev_voice, (coalesce(CAST(rev_sms_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm2 * 100 AS BIGINT), 0) * -2) AS nv_rev_sms, (coalesce(CAST(rev_data_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm2 * 100 AS BIGINT), 0) * -2) AS nv_rev_data, (coalesce(CAST(rev_vas_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm2 * 100 AS BIGINT), 0) * -2) AS nv_rev_vas, (coalesce(CAST(rev_roaming_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm2 * 100 AS BIGINT), 0) * -2) AS nv_rev_roaming,
           ((coalesce(CAST(rev_voice_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm2 * 100 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(rev_voice_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_voice_tm6 * 100 AS BIGINT), 0) * -2) * -2) AS na_rev_voice, ((coalesce(CAST(rev_sms_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm2 * 100 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(rev_sms_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_sms_tm6 * 100 AS BIGINT), 0) * -2) * -2) AS na_rev_sms, ((coalesce(CAST(rev_data_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm2 * 100 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(rev_data_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_data_tm6 * 100 AS BIGINT), 0) * -2) * -2) AS na_rev_data, ((coalesce(CAST(rev_vas_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm2 * 100 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(rev_vas_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_vas_tm6 * 100 AS BIGINT), 0) * -2) * -2) AS na_rev_vas, ((coalesce(CAST(rev_roaming_tm0 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm2 * 100 AS BIGINT), 0) * -2) * 2 + (coalesce(CAST(rev_roaming_tm4 * 100 AS BIGINT), 0) * 2 + coalesce(CAST(rev_roaming_tm6 * 100 AS BIGINT), 0) * -2) * -2) AS na_rev_roaming
    FROM lags
)
SELECT month_id, 'rev_voice' AS measure, CAST(sum(nv_rev_voice) AS DOUBLE) / (count(*) * 400.0) AS mean_velo_m_wm0, sqrt(CAST(CAST(count(*) AS HUGEINT) * sum(CAST(nv_rev_voice AS HUGEINT) * CAST(nv_rev_voice AS HUGEINT)) - CAST(sum(nv_rev_voice) AS HUGEINT) * CAST(sum(nv_rev_voice) AS HUGEINT) AS DOUBLE) / (CAST(count(*) * count(*) AS DOUBLE) * 160000.0)) AS std_velo_m_wm0, CAST(sum(na_rev_voice) AS DOUBLE) / (count(*) * 1600.0) AS mean_accel_m, sqrt(CAST(CAST(count(*) AS HUGEINT) * sum(CAST(na_rev_voice AS HUGEINT) * CAST(na_rev_voice AS HUGEINT)) - CAST(sum(na_rev_voice) AS HUGEINT) * CAST(sum(na_rev_voice) AS HUGEINT) AS DOUBLE) / (CAST(count(*) * count(*) AS DOUBLE) * 2560000.0)) AS std_accel_m FROM feats GROUP BY month_id
UNION ALL
SELECT month_id, 'rev_sms' AS measure, CAST(sum(nv_rev_sms) AS DOUBLE) / (count(*) * 400.0) AS mean_velo_m_wm0, sqrt(CAST(CAST(count(*) AS HUGEINT) * sum(CAST(nv_rev_sms AS HUGEINT) * CAST(nv_rev_sms AS HUGEINT)) - CAST(sum(nv_rev_sms) AS HUGEINT) * CAST(sum(nv_rev_sms) AS HUGEINT) AS DOUBLE) / (CAST(count(*) * count(*) AS DOUBLE) * 160000.0)) AS std_velo_m_wm0, CAST(sum(na_rev_sms) AS DOUBLE) / (count(*) * 1600.0) AS mean_accel_m, sqrt(CAST(CAST(count(*) AS HUGEINT) * sum(CAST(na_rev_sms AS HUGEINT) * CAST(na_rev_sms AS HUGEINT)) - CAST(sum(na_rev_sms) AS HUGEINT) * CAST(sum(na_rev_sms) AS HUGEINT) AS DOUBLE) / (CAST(count(*) * count(*) AS DOUBLE) * 2560000.0)) AS std_accel_m FROM feats GROUP BY month_id
UNION ALL
SELECT month_id, 'rev_data' AS measure, CAST(sum(nv_rev_data) AS DOUBLE) / (count(*) * 400.0) AS mean_velo_m_wm0, sqrt(CAST(CAST(count(*) AS HUGEINT) * sum(CAST(nv_rev_data AS HUGEINT) * CAST(nv_rev_data AS HUGEINT)) - CAST(sum(nv_rev_data) AS HUGEINT) * CAST(sum(nv_rev_data) AS HUGEINT) AS DOUBLE) / (CAST(count(*) * count(*) AS DOUBLE) * 160000.0)) AS std_velo_m_wm0, CAST(sum(na_rev_data) AS DOUBLE) / (count(*) * 1600.0) AS mean_accel_m, sqrt(CAST(CAST(count(*) AS HUGEINT) * sum(CAST(na_rev_data AS HUGEINT) * CAST(na_rev_data AS HUGEINT)) - CAST(sum(na_rev_data) AS HUGEINT) * CAST(sum(na_rev_data) AS HUGEINT) AS DOUBLE) / (CAST(count(*) * count(*) AS DOUBLE) * 2560000.0)) AS std_accel_m FROM feats GROUP BY month_id
UNION ALL
SELECT month_id, 'rev_vas' AS measure, CAST(sum(nv_rev_vas) AS DOUBLE) / (count(*) * 400.0) AS mean_velo_m_wm0, sqrt(CAST(CAST(count(*) AS HUGEINT) * sum(CAST(nv_rev_vas AS HUGEINT) * CAST(nv_rev_vas AS HUGEINT)) - CAST(sum(nv_rev_vas) AS HUGEINT) * CAST(sum(nv_rev_vas) AS HUGEINT) AS DOUBLE) / (CAST(count(*) * count(*) AS DOUBLE) * 160000.0)) AS std_velo_m_wm0, CAST(sum(na_rev_vas) AS DOUBLE) / (count(*) * 1600.0) AS mean_accel_m, sqrt(CAST(CAST(count(*) AS HUGEINT) * sum(CAST(na_rev_vas AS HUGEINT) * CAST(na_rev_vas AS HUGEINT)) - CAST(sum(na_rev_vas) AS HUGEINT) * CAST(sum(na_rev_vas) AS HUGEINT) AS DOUBLE) / (CAST(count(*) * count(*) AS DOUBLE) * 2560000.0)) AS std_accel_m FROM feats GROUP BY month_id
UNION ALL
SELECT month_id, 'rev_roaming' AS measure, CAST(sum(nv_rev_roaming) AS DOUBLE) / (count(*) * 400.0) AS mean_velo_m_wm0, sqrt(CAST(CAST(count(*) AS HUGEINT) * sum(CAST(nv_rev_roaming AS HUGEINT) * CAST(nv_rev_roaming AS HUGEINT)) - CAST(sum(nv_rev_roaming) AS HUGEINT) * CAST(sum(nv_rev_roaming) AS HUGEINT) AS DOUBLE) / (CAST(count(*) * count(*) AS DOUBLE) * 160000.0)) AS std_velo_m_wm0, CAST(sum(na_rev_roaming) AS DOUBLE) / (count(*) * 1600.0) AS mean_accel_m, sqrt(CAST(CAST(count(*) AS HUGEINT) * sum(CAST(na_rev_roaming AS HUGEINT) * CAST(na_rev_roaming AS HUGEINT)) - CAST(sum(na_rev_roaming) AS HUGEINT) * CAST(sum(na_rev_roaming) AS HUGEINT) AS DOUBLE) / (CAST(count(*) * count(*) AS DOUBLE) * 2560000.0)) AS std_accel_m FROM feats GROUP BY month_id
