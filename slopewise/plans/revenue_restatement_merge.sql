-- Curated revenue: per subscription and month the latest load wins, then the later month stamp.
SELECT crm_subscription_id, month_start, analytic_id, register_date,
       rev_voice, rev_sms, rev_data, rev_vas, rev_roaming, ddate, register_status_date
FROM (
    SELECT *, CAST(date_trunc('month', month_id) AS DATE) AS month_start,
           row_number() OVER (PARTITION BY crm_subscription_id, date_trunc('month', month_id)
                              ORDER BY ddate DESC, month_id DESC) AS rn
    FROM revenue_monthly
    WHERE month_id IS NOT NULL
)
WHERE rn = 1
