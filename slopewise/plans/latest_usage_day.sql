-- Scoring date of the usage feed: its greatest usage day as text.
SELECT strftime(max(day_id), '%Y-%m-%d') AS scoring_day FROM usage_daily
