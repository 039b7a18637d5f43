-- uses: user_events, converting_pairs
SELECT advertiser_id, least(seen, 20)::INT AS frequency, count(*) AS users, count(first_conversion) AS converters,
       converters / sum(users) OVER (PARTITION BY advertiser_id ORDER BY frequency DESC) AS conversion_rate
FROM (
    SELECT advertiser_id, user_id, first_conversion, count(*) AS seen
    FROM user_events LEFT JOIN converting_pairs USING (user_id, advertiser_id)
    WHERE event_type_id = 1 AND coalesce(event_date <= first_conversion, true)
    GROUP BY ALL
)
GROUP BY 1, 2
