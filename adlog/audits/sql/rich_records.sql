-- uses: valid_records
SELECT file_name, line_no, pending,
       v['EventID'] AS event_id, v['UserID'] AS user_id, v['EventTypeID']::TINYINT AS event_type_id,
       v['InteractionID'] AS interaction_id, v['InteractionDuration'] AS interaction_duration,
       v['VideoAssetID'] AS video_asset_id, event_time AS interaction_date, v['EntityID']::INT AS entity_id,
       v['PlacementID'] AS placement_id, v['SiteID'] AS site_id, v['CampaignID'] AS campaign_id,
       v['BrandID'] AS brand_id, v['AdvertiserID']::INT AS advertiser_id, v['AccountID']::INT AS account_id,
       v['PCP'] AS pcp
FROM valid_records
WHERE feed = 'Rich'
