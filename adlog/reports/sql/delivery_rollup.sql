SELECT list_count([advertiser_id, campaign_id, site_id, placement_id])::INT AS depth, *
FROM (
    SELECT advertiser_id, campaign_id, site_id, placement_id,
           count(*) FILTER (event_type_id = 1) AS impressions, count(*) FILTER (event_type_id = 2) AS clicks,
           count(DISTINCT lower(user_id)) FILTER (event_type_id = 1 AND user_id <> '') AS reach
    FROM standard_store
    WHERE event_type_id IN (1, 2)
    GROUP BY ROLLUP (advertiser_id, campaign_id, site_id, placement_id)
    HAVING count(*) > 0
)
