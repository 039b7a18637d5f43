SELECT r.event_id, r.user_id, interaction_date, r.event_type_id AS interaction_type, adv_table, s.site_id,
       referrer, date_diff('second', event_date, interaction_date) AS delay_seconds
FROM standard_store s JOIN rich_store r ON lower(s.event_id) = lower(r.event_id)
WHERE s.event_type_id = 1 AND s.event_id <> '' AND delay_seconds BETWEEN 0 AND 3600
