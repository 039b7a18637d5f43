-- uses: standard_load
SELECT adv_table, event_date::DATE AS event_day, event_type_id, count(*) AS events, count(added) AS added_events
FROM (FROM standard_store UNION ALL BY NAME SELECT *, true AS added FROM standard_load)
GROUP BY 1, 2, 3
