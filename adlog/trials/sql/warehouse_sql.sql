-- uses: lookup_upsert
SELECT adv_table, user_id, event_id, event_type_id, event_date, campaign_id, site_id, entity_id, placement_id, ip,
       advertiser_id, referrer,
       c.cells[2] AS campaign_name, s.cells[2] AS site_name, p.cells[2] AS placement_name, a.cells[2] AS ad_name
FROM standard_store
LEFT JOIN lookup_upsert c ON c.table_name = 'Campaigns' AND c.lookup_id = campaign_id::VARCHAR
LEFT JOIN lookup_upsert s ON s.table_name = 'Sites' AND s.lookup_id = site_id::VARCHAR
LEFT JOIN lookup_upsert p ON p.table_name = 'Placements' AND p.lookup_id = placement_id::VARCHAR
LEFT JOIN lookup_upsert a ON a.table_name = 'Ads' AND a.lookup_id = entity_id::VARCHAR
WHERE event_date >= '2024-05-06 12:00:00' AND event_date < '2024-05-13 12:00:00'
