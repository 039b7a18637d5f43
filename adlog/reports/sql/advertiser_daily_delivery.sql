-- uses: advertiser_dictionary
SELECT s.advertiser_id, event_date::DATE AS event_day, advertiser_name,
       count(*) FILTER (event_type_id = 1) AS impressions, count(*) FILTER (event_type_id = 2) AS clicks,
       count(*) - impressions - clicks AS other_events, count(DISTINCT nullif(lower(user_id), '')) AS users,
       clicks / nullif(impressions, 0) AS click_rate
FROM standard_store s LEFT JOIN advertiser_dictionary d ON d.advertiser_id = s.advertiser_id
GROUP BY 1, 2, 3
