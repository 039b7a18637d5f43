-- uses: loaded_facts, stored_facts
WITH facts AS (
    SELECT *, feed = 'Standard' AND event_time < '2024-01-15' AS expired
    FROM (SELECT *, true AS is_old FROM stored_facts UNION ALL BY NAME SELECT *, false AS is_old FROM loaded_facts)
)
SELECT table_name, event_time::DATE AS event_day,
       count(*) FILTER (is_old AND NOT expired) AS migrated_rows, count(*) FILTER (expired) AS expired_rows,
       count(*) FILTER (NOT expired) AS row_count,
       count(DISTINCT user_id) FILTER (NOT expired AND user_id <> '') AS users
FROM facts WHERE is_old OR NOT expired
GROUP BY ALL
