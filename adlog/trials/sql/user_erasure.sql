-- uses: waiting_facts, stored_facts
WITH listed AS (
    SELECT lower(trim(user_id, ' ')) AS id FROM erasure_requests WHERE id <> ''
), stored AS (
    SELECT *, user_id IN (FROM listed) AS is_listed FROM stored_facts
), added AS (
    SELECT * FROM waiting_facts ANTI JOIN (FROM stored WHERE NOT is_listed) USING (feed, key)
    WHERE user_id NOT IN (FROM listed)
    QUALIFY row_number() OVER (PARTITION BY feed, key ORDER BY file_name, line_no) = 1
), fates AS (
    SELECT table_name, event_time, user_id, if(is_listed, 'erased', 'kept') AS fate FROM stored
    UNION ALL SELECT table_name, event_time, user_id, 'added' FROM added
    UNION ALL SELECT table_name, event_time, user_id, 'blocked' FROM waiting_facts WHERE user_id IN (FROM listed)
)
SELECT table_name, event_time::DATE AS event_day,
       count(*) FILTER (fate = 'erased') AS erased_rows, count(*) FILTER (fate = 'blocked') AS blocked_records,
       count(*) FILTER (fate = 'added') AS added_rows, count(*) FILTER (fate IN ('kept', 'added')) AS row_count,
       count(DISTINCT user_id) FILTER (fate IN ('kept', 'added') AND user_id <> '') AS users
FROM fates
GROUP BY ALL
