WITH daily AS (
    SELECT advertiser_id, event_date::DATE AS day, count(*) AS n FROM standard_store GROUP BY ALL
), checked AS (
    SELECT DISTINCT advertiser_id, day + unnest([7, 14, 21, 28, 35]) AS event_day FROM daily
), compared AS (
    SELECT c.advertiser_id, event_day,
           max(coalesce(n, 0)) FILTER (back = 0) AS events, median(coalesce(n, 0)) FILTER (back > 0) AS baseline
    FROM (SELECT *, unnest([0, 7, 14, 21, 28, 35]) AS back FROM checked) c
    LEFT JOIN daily d ON d.advertiser_id = c.advertiser_id AND day = event_day - back
    GROUP BY ALL
)
SELECT advertiser_id, event_day, events, baseline::BIGINT AS baseline,
       if(events < baseline, 'drop', 'spike') AS direction
FROM compared
WHERE event_day <= '2024-05-31' AND baseline >= 5 AND (events < baseline / 3 OR events > 2 * baseline)
