WITH hosts AS (
    SELECT advertiser_id,
           coalesce(nullif(regexp_extract(lower(referrer), '^https?://([^/:#?]*)', 1), ''), '(none)') AS host,
           count(*) AS impressions
    FROM standard_store WHERE event_type_id = 1 GROUP BY ALL
)
SELECT advertiser_id, host,
       (row_number() OVER (PARTITION BY advertiser_id ORDER BY impressions DESC, host))::INT AS host_rank,
       impressions, impressions / sum(impressions) OVER (PARTITION BY advertiser_id) AS impression_share
FROM hosts
QUALIFY host_rank <= 20
