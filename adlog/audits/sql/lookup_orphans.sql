-- uses: advertiser_dictionary, match_load
WITH used AS (
    UNPIVOT (
        SELECT event_date, advertiser_id AS Advertisers, campaign_id AS Campaigns, site_id AS Sites,
               placement_id AS Placements, entity_id AS Ads
        FROM standard_store
    ) ON COLUMNS(* EXCLUDE (event_date)) INTO NAME table_name VALUE missing_id
)
SELECT table_name, missing_id, count(*) AS events, min(event_date) AS first_seen, max(event_date) AS last_seen
FROM used u
WHERE NOT if(table_name = 'Advertisers',
             missing_id IN (SELECT advertiser_id FROM advertiser_dictionary),
             EXISTS (FROM match_load m WHERE m.table_name = u.table_name AND cells[1] = missing_id::VARCHAR))
GROUP BY ALL
