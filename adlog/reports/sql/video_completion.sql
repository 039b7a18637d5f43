SELECT video_asset_id, count(*) AS plays,
       count(*) FILTER (progress >= 5) AS reached_25, count(*) FILTER (progress >= 6) AS reached_50,
       count(*) FILTER (progress >= 7) AS reached_75, count(*) FILTER (progress >= 8) AS completed,
       completed / plays AS completion_rate
FROM (
    SELECT video_asset_id, max(event_type_id) AS progress
    FROM rich_store
    WHERE event_type_id BETWEEN 4 AND 8 AND video_asset_id <> ''
    GROUP BY video_asset_id, lower(event_id), lower(user_id)
)
GROUP BY 1
