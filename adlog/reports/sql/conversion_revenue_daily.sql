SELECT *, sum(revenue) OVER (
    PARTITION BY advertiser_id, conversion_tag_id, date_trunc('month', conversion_day) ORDER BY conversion_day
) AS revenue_month_to_date
FROM (
    SELECT coalesce(advertiser_id, 0) AS advertiser_id, coalesce(conversion_tag_id, '') AS conversion_tag_id,
           conversion_date::DATE AS conversion_day, count(*) AS conversions,
           count(DISTINCT nullif(lower(user_id), '')) AS users,
           coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(revenue), 0) AS revenue
    FROM conversion_store GROUP BY 1, 2, 3
)
