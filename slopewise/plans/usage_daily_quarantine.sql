-- Raw usage rows that may not enter the clean table, with the first failing rule.
SELECT * FROM (
    SELECT *,
           CASE WHEN day_id IS NULL THEN 'null_day'
                WHEN data_mb < 0 OR voice_min < 0 OR sms_cnt < 0 THEN 'negative_usage' END AS reason
    FROM usage_daily
)
WHERE reason IS NOT NULL
