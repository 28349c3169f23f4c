-- Scoring date of the revenue table: its greatest month as text.
SELECT strftime(max(month_id), '%Y-%m-%d') AS scoring_day FROM revenue_monthly
