-- Snapshot anchors and exclusive lookback starts of every valid requested run.
WITH runs AS (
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
),
latest AS (
    SELECT 'revenue_monthly' AS source_table, 'month_id' AS date_column, max(month_id) AS d FROM revenue_monthly
    UNION ALL
    SELECT 'usage_daily', 'day_id', max(day_id) FROM usage_daily
    UNION ALL
    SELECT 'topup_events', 'event_ts', max(CAST(timezone('UTC', event_ts) AS DATE)) FROM topup_events
),
based AS (
    SELECT r.run_id, r.mode, r.feature_range, r.num_snapshots,
           coalesce(CAST(try_strptime(r.scoring_day, '%Y-%m-%d') AS DATE), l.d) AS base
    FROM runs r LEFT JOIN latest l ON l.source_table = r.source_table AND l.date_column = r.date_column
    WHERE r.reason IS NULL
),
snaps AS (
    SELECT run_id, CAST(i AS INTEGER) AS snapshot, CAST(base - to_months(i) AS DATE) AS anchor, mode, feature_range
    FROM based, range(0, 1000) t(i)
    WHERE i < num_snapshots AND base IS NOT NULL
)
SELECT run_id, snapshot, anchor,
       CASE WHEN mode = 'daily' THEN CAST(anchor - to_days(feature_range) AS DATE)
            ELSE CAST(anchor - to_months(feature_range) AS DATE) END AS lookback_start
FROM snaps
