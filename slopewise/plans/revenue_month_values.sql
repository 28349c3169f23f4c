-- Summed counted revenue per entity, month and measure.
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
)
SELECT analytic_id, register_date, month_start,
       CAST(sum(rev_voice) AS DECIMAL(22,2)) AS rev_voice, CAST(sum(rev_sms) AS DECIMAL(22,2)) AS rev_sms, CAST(sum(rev_data) AS DECIMAL(22,2)) AS rev_data, CAST(sum(rev_vas) AS DECIMAL(22,2)) AS rev_vas, CAST(sum(rev_roaming) AS DECIMAL(22,2)) AS rev_roaming
FROM counted
GROUP BY analytic_id, register_date, month_start
