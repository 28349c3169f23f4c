-- Whether each requested trend-feature run may run, the first broken rule, and its window count.
SELECT run_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN
            CASE WHEN stride_size = 0 THEN 1
                 ELSE CAST(floor((feature_range - window_size) / stride_size) AS INTEGER) + 1 END
       END AS num_windows
FROM (
    SELECT *,
           CASE WHEN mode IS NULL OR mode NOT IN ('monthly', 'daily') THEN 'bad_mode'
                WHEN feature_range < 2 THEN 'range_too_small'
                WHEN stride_size < 0 THEN 'negative_stride'
                WHEN window_size < 2 THEN 'window_too_small'
                WHEN window_size > feature_range THEN 'window_exceeds_range'
                WHEN num_snapshots < 1 THEN 'no_snapshots'
                WHEN scoring_day IS NOT NULL
                     AND NOT coalesce(regexp_full_match(scoring_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                      AND try_strptime(scoring_day, '%Y-%m-%d') IS NOT NULL, false)
                     THEN 'bad_scoring_day'
                WHEN source_table IS NULL
                     OR source_table NOT IN ('revenue_monthly', 'usage_daily', 'topup_events') THEN 'unknown_table'
           END AS reason
    FROM feature_runs
)
