-- uses: event_fields
SELECT file_name, line_no, field_count::INT AS field_count,
       v['UserID'] AS user_id, v['EventID'] AS event_id, v['EventTypeID'] AS event_type_id,
       v['EventDate'] AS event_date, v['CampaignID'] AS campaign_id, v['SiteID'] AS site_id,
       v['EntityID'] AS entity_id, v['PlacementID'] AS placement_id, v['IP'] AS ip,
       v['AdvertiserID'] AS advertiser_id, v['Referrer'] AS referrer
FROM (
    SELECT file_name, line_no, field_count, map(list(column_name), list(raw)) AS v
    FROM event_fields WHERE feed = 'Standard' GROUP BY ALL
)
