SELECT lower(user_id) AS user_id, advertiser_id,
       min(conversion_date) AS first_conversion, max(conversion_date) AS last_conversion
FROM conversion_store
GROUP BY 1, 2
