-- uses: last_touch_attribution
SELECT coalesce(advertiser_id, 0) AS advertiser_id,
       CASE WHEN credited IS NULL THEN if(entity_id IS NULL, 'neither', 'log_only')
            WHEN entity_id IS NULL THEN 'server_only'
            ELSE if(credited = entity_id, 'same', 'different') END AS verdict,
       count(*) AS conversions, coalesce(sum(c.revenue), 0) AS revenue
FROM (
    SELECT *, if(regexp_full_match(winner_entity_id, '\d{1,9}'), winner_entity_id, NULL)::INT AS credited
    FROM conversion_store
) c
JOIN last_touch_attribution USING (conversion_id)
GROUP BY 1, 2
