SELECT * REPLACE (lower(user_id) AS user_id), event_date::DATE AS event_day
FROM standard_store
WHERE user_id <> ''
