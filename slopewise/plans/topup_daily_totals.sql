-- Per subscription and UTC day: amount and number of distinct successful recharges.
SELECT crm_subscription_id,
       CAST(timezone('UTC', event_ts) AS DATE) AS event_day,
       CAST(sum(amount) AS DECIMAL(20,2)) AS topup_amount,
       count(*) AS topup_count
FROM (SELECT DISTINCT ON (event_id) * FROM topup_events WHERE status = 'ok')
GROUP BY 1, 2
