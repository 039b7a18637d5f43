-- uses: user_events, converting_pairs
WITH pairs AS (
    SELECT user_id, advertiser_id, shown, min(event_date) FILTER (event_type_id = 2 AND event_date >= shown) AS click
    FROM (
        SELECT *, min(event_date) FILTER (event_type_id = 1) OVER (PARTITION BY user_id, advertiser_id) AS shown
        FROM user_events
    )
    WHERE shown IS NOT NULL
    GROUP BY ALL
)
SELECT advertiser_id, count(*) AS reached, count(click) AS clicked,
       count(*) FILTER (last_conversion >= click) AS click_converted,
       count(*) FILTER (last_conversion >= shown AND (click IS NULL OR last_conversion < click)) AS view_converted
FROM pairs LEFT JOIN converting_pairs USING (user_id, advertiser_id)
GROUP BY ALL
