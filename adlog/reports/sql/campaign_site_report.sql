-- uses: lookup_upsert
WITH monthly AS (
    SELECT date_trunc('month', event_date)::DATE AS month_start, campaign_id, site_id,
           count(*) FILTER (event_type_id = 1) AS impressions, count(*) FILTER (event_type_id = 2) AS clicks
    FROM standard_store WHERE event_type_id IN (1, 2) GROUP BY ALL
)
SELECT month_start, campaign_id, site_id, c.cells[2] AS campaign_name, s.cells[2] AS site_name,
       impressions, clicks,
       impressions / nullif(sum(impressions) OVER (PARTITION BY month_start, campaign_id), 0) AS impression_share
FROM monthly
LEFT JOIN lookup_upsert c ON c.table_name = 'Campaigns' AND c.lookup_id = campaign_id::VARCHAR
LEFT JOIN lookup_upsert s ON s.table_name = 'Sites' AND s.lookup_id = site_id::VARCHAR
