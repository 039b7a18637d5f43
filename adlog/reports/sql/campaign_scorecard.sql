WITH others AS (
    SELECT campaign_id, 'interaction' AS kind, NULL AS amount FROM rich_store
    UNION ALL SELECT campaign_id, 'conversion', revenue FROM conversion_store
), facts AS (
    SELECT campaign_id, event_type_id::VARCHAR AS kind, NULL AS amount FROM standard_store
    UNION ALL SELECT if(regexp_full_match(campaign_id, '\d{1,9}'), campaign_id, '0')::INT, kind, amount FROM others
)
SELECT campaign_id, count(*) FILTER (kind = '1') AS impressions, count(*) FILTER (kind = '2') AS clicks,
       count(*) FILTER (kind = 'interaction') AS interactions, count(*) FILTER (kind = 'conversion') AS conversions,
       coalesce(sum(amount), 0) AS revenue, 1000 * revenue::DOUBLE / nullif(impressions, 0) AS revenue_per_mille
FROM facts
GROUP BY campaign_id
