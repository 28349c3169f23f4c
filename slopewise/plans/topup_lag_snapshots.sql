-- Daily recharge amount and count lag tables for four anchors a month apart.
WITH counted AS (
    SELECT analytic_id, crm_subscription_id, CAST(timezone('UTC', event_ts) AS DATE) AS event_day,
           amount AS topup_amount, 1 AS topup_count
    FROM (SELECT DISTINCT * FROM topup_events WHERE status = 'ok')
),
anchors AS (
    SELECT i AS snapshot, CAST(a0 - to_months(i) AS DATE) AS anchor
    FROM (SELECT max(event_day) AS a0 FROM counted), range(0, 4) t(i)
),
lagged AS (
    SELECT c.*, s.snapshot, s.anchor, date_diff('day', c.event_day, s.anchor) AS lag
    FROM counted c, anchors s
),
lags AS (
    SELECT analytic_id, crm_subscription_id, snapshot, strftime(anchor, '%Y-%m-%d') AS month_id,
        sum(CASE WHEN lag = 6 THEN topup_amount END) AS topup_amount_tm6,
        sum(CASE WHEN lag = 6 THEN topup_count END) AS topup_count_tm6,
        sum(CASE WHEN lag = 5 THEN topup_amount END) AS topup_amount_tm5,
        sum(CASE WHEN lag = 5 THEN topup_count END) AS topup_count_tm5,
        sum(CASE WHEN lag = 4 THEN topup_amount END) AS topup_amount_tm4,
        sum(CASE WHEN lag = 4 THEN topup_count END) AS topup_count_tm4,
        sum(CASE WHEN lag = 3 THEN topup_amount END) AS topup_amount_tm3,
        sum(CASE WHEN lag = 3 THEN topup_count END) AS topup_count_tm3,
        sum(CASE WHEN lag = 2 THEN topup_amount END) AS topup_amount_tm2,
        sum(CASE WHEN lag = 2 THEN topup_count END) AS topup_count_tm2,
        sum(CASE WHEN lag = 1 THEN topup_amount END) AS topup_amount_tm1,
        sum(CASE WHEN lag = 1 THEN topup_count END) AS topup_count_tm1,
        sum(CASE WHEN lag = 0 THEN topup_amount END) AS topup_amount_tm0,
        sum(CASE WHEN lag = 0 THEN topup_count END) AS topup_count_tm0
    FROM lagged
    WHERE lag BETWEEN 0 AND 6
    GROUP BY analytic_id, crm_subscription_id, snapshot, anchor
)
SELECT analytic_id,
       crm_subscription_id,
       month_id,
       CAST(topup_amount_tm6 AS DECIMAL(20,2)) AS topup_amount_tm6,
       CAST(topup_count_tm6 AS BIGINT) AS topup_count_tm6,
       CAST(topup_amount_tm5 AS DECIMAL(20,2)) AS topup_amount_tm5,
       CAST(topup_count_tm5 AS BIGINT) AS topup_count_tm5,
       CAST(topup_amount_tm4 AS DECIMAL(20,2)) AS topup_amount_tm4,
       CAST(topup_count_tm4 AS BIGINT) AS topup_count_tm4,
       CAST(topup_amount_tm3 AS DECIMAL(20,2)) AS topup_amount_tm3,
       CAST(topup_count_tm3 AS BIGINT) AS topup_count_tm3,
       CAST(topup_amount_tm2 AS DECIMAL(20,2)) AS topup_amount_tm2,
       CAST(topup_count_tm2 AS BIGINT) AS topup_count_tm2,
       CAST(topup_amount_tm1 AS DECIMAL(20,2)) AS topup_amount_tm1,
       CAST(topup_count_tm1 AS BIGINT) AS topup_count_tm1,
       CAST(topup_amount_tm0 AS DECIMAL(20,2)) AS topup_amount_tm0,
       CAST(topup_count_tm0 AS BIGINT) AS topup_count_tm0
FROM lags
