-- Each recharge event once, however often it was delivered.
SELECT DISTINCT ON (event_id) * FROM topup_events
