-- uses: user_events
-- Every pair of a conversion and a touch in the 720 hours before it.
SELECT conversion_id, conversion_date, revenue, t.*, date_diff('second', event_date, conversion_date) AS lag_seconds
FROM conversion_store c
JOIN user_events t ON t.user_id = lower(c.user_id) AND t.advertiser_id = c.advertiser_id
WHERE t.event_type_id IN (1, 2) AND lag_seconds BETWEEN 0 AND 720 * 3600
