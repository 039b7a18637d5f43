SELECT lower(event_id) AS event_id, event_date, list_sort(list(DISTINCT adv_table)) AS adv_tables,
       count(*) AS copies, count(DISTINCT advertiser_id) = 1 AS same_advertiser
FROM standard_store
GROUP BY 1, 2
HAVING count(DISTINCT adv_table) > 1
