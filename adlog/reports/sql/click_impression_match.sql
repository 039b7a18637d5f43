-- uses: user_events
SELECT c.adv_table, c.event_id, c.event_date, i.event_id AS impression_id,
       date_diff('second', i.event_date, c.event_date) AS delay_seconds
FROM (FROM standard_store WHERE event_type_id = 2) c
LEFT JOIN (FROM user_events WHERE event_type_id = 1) i
    ON i.user_id = lower(c.user_id) AND i.placement_id = c.placement_id AND i.entity_id = c.entity_id
    AND i.event_date BETWEEN c.event_date - INTERVAL 3600 SECOND AND c.event_date
QUALIFY row_number() OVER (
    PARTITION BY c.adv_table, c.event_id, c.event_date ORDER BY i.event_date DESC, i.event_id DESC) = 1
