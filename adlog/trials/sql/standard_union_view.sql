-- uses: standard_load
SELECT * EXCLUDE (adv_table, event_day)
FROM (FROM standard_load UNION ALL BY NAME FROM standard_store)
WHERE contains(adv_table, 'Std')
