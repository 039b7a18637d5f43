-- uses: conversion_touches
WITH served AS (
    FROM conversion_touches
    QUALIFY row_number() OVER (
        PARTITION BY adv_table, event_id, event_date ORDER BY conversion_date, conversion_id) = 1
), changes AS (
    FROM served
    QUALIFY site_id IS DISTINCT FROM lag(site_id) OVER (PARTITION BY conversion_id ORDER BY event_date, site_id)
), paths AS (
    SELECT conversion_id, list(site_id ORDER BY event_date, site_id) AS sites FROM changes GROUP BY ALL
)
SELECT advertiser_id, coalesce(array_to_string(sites[greatest(len(sites) - 4, 1):], '>'), '') AS site_path,
       count(*) AS conversions, coalesce(sum(revenue), 0) AS revenue
FROM conversion_store LEFT JOIN paths USING (conversion_id)
WHERE user_id <> '' AND advertiser_id IS NOT NULL
GROUP BY 1, 2
