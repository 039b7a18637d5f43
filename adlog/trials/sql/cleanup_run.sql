-- uses: raw_file_retention
SELECT kind, target, count(*) FILTER (goes) AS removed, count(*) FILTER (NOT goes) AS kept
FROM (
    SELECT 'table' AS kind, adv_table AS target, event_date < '2024-01-15' AS goes FROM standard_store
    UNION ALL SELECT 'table', 'MM_Conversion', false FROM conversion_store
    UNION ALL SELECT 'table', 'MM_Rich', false FROM rich_store
    UNION ALL
    SELECT 'folder', regexp_replace(path, '/?[^/]*$', ''), path IN (SELECT path FROM raw_file_retention)
    FROM disk_listing
)
GROUP BY ALL
