-- uses: last_touch_attribution
SELECT advertiser_id, touch_type, count(*) AS conversions,
       list_sort(list(lag_seconds))[(conversions + 1) // 2] AS median_seconds,
       list_sort(list(lag_seconds))[(9 * conversions + 9) // 10] AS p90_seconds,
       count(*) FILTER (lag_seconds <= 86400) AS within_day, count(*) FILTER (lag_seconds <= 604800) AS within_week
FROM last_touch_attribution JOIN conversion_store USING (conversion_id)
WHERE touch_type <> 'none'
GROUP BY 1, 2
