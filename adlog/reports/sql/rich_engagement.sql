SELECT i.entity_id, count(DISTINCT id) AS impressions, count(DISTINCT lower(r.event_id)) AS engaged,
       count(r.event_id) AS interactions,
       sum(if(regexp_full_match(interaction_duration, '\d{1,4}'), interaction_duration, '0')::INT)::BIGINT
           AS dwell_seconds,
       engaged / impressions AS engagement_rate
FROM (
    SELECT DISTINCT entity_id, lower(event_id) AS id FROM standard_store WHERE event_type_id = 1 AND event_id <> ''
) i
LEFT JOIN rich_store r ON lower(r.event_id) = id
GROUP BY 1
