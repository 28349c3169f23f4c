-- One row per entity and month copied from its first row by ddate desc, subscription asc, month_id desc.
SELECT analytic_id, register_date, month_start, rev_voice, rev_sms, rev_data, rev_vas, rev_roaming
FROM (
    SELECT *, CAST(date_trunc('month', month_id) AS DATE) AS month_start,
           row_number() OVER (PARTITION BY analytic_id, register_date, date_trunc('month', month_id)
                              ORDER BY ddate DESC, crm_subscription_id ASC, month_id DESC) AS rn
    FROM revenue_monthly
    WHERE month_id IS NOT NULL
)
WHERE rn = 1
