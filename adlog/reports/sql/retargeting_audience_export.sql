WITH engagements(advertiser_id, user_id, moment) AS (
    SELECT advertiser_id, lower(user_id), event_date FROM standard_store WHERE event_type_id = 2
    UNION ALL SELECT advertiser_id, lower(user_id), interaction_date FROM rich_store
)
SELECT advertiser_id, user_id, count(*) AS engagements, max(moment) AS last_engaged
FROM engagements e
WHERE user_id <> '' AND advertiser_id IS NOT NULL AND moment::DATE BETWEEN '2024-05-02' AND '2024-05-31'
  AND NOT EXISTS (
      FROM conversion_store c
      WHERE c.advertiser_id = e.advertiser_id AND lower(c.user_id) = e.user_id
        AND conversion_date::DATE BETWEEN '2024-05-02' AND '2024-05-31')
GROUP BY ALL
