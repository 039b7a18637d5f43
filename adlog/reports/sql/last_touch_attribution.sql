-- uses: conversion_touches
SELECT conversion_id, c.revenue,
       CASE w.event_type_id WHEN 2 THEN 'click' WHEN 1 THEN 'impression' ELSE 'none' END AS touch_type,
       event_id, w.campaign_id, w.site_id, entity_id, lag_seconds
FROM conversion_store c
LEFT JOIN (
    FROM conversion_touches
    QUALIFY row_number() OVER (
        PARTITION BY conversion_id ORDER BY event_type_id DESC, event_date DESC, event_id DESC, adv_table DESC) = 1
) w USING (conversion_id)
