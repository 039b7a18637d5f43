SELECT conversion_id, lag(conversion_id) OVER alike AS previous_id,
       date_diff('second', lag(conversion_date) OVER alike, conversion_date) AS gap_seconds, revenue
FROM conversion_store
WHERE user_id <> ''
WINDOW alike AS (PARTITION BY lower(user_id), advertiser_id, conversion_tag_id, order_id, revenue
                 ORDER BY conversion_date, conversion_id)
QUALIFY gap_seconds <= 300
