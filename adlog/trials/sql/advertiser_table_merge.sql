-- uses: advertiser_dictionary
WITH routed AS (
    SELECT s.adv_table AS old_table, event_id, event_date,
           coalesce(d.adv_table, (SELECT adv_table FROM advertiser_dictionary WHERE advertiser_id = 0),
                    'Std_Unknown') AS new_table
    FROM standard_store s LEFT JOIN advertiser_dictionary d USING (advertiser_id)
)
SELECT *, if(row_number() OVER same_key = 1, 'moved', 'dropped') AS outcome
FROM routed
WINDOW same_key AS (
    PARTITION BY new_table, lower(event_id), event_date ORDER BY old_table <> new_table, old_table, event_id)
QUALIFY old_table <> new_table
