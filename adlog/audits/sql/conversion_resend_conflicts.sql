-- uses: conversion_records
WITH stored AS (
    SELECT lower(conversion_id) AS key, 'store' AS kept_in, revenue, quantity
    FROM conversion_store
    QUALIFY conversion_id = min(conversion_id) OVER (PARTITION BY key)
), loaded AS (
    SELECT lower(conversion_id) AS key, 'load' AS kept_in, revenue, quantity
    FROM conversion_records
    WHERE pending AND key NOT IN (SELECT key FROM stored)
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY file_name, line_no) = 1
)
SELECT file_name, line_no, key AS conversion_id, kept_in, kept.revenue AS kept_revenue,
       sent.revenue AS sent_revenue, kept.quantity AS kept_quantity, sent.quantity AS sent_quantity
FROM conversion_records sent JOIN (FROM stored UNION ALL FROM loaded) kept ON key = lower(conversion_id)
WHERE pending AND (sent.revenue IS DISTINCT FROM kept.revenue OR sent.quantity IS DISTINCT FROM kept.quantity)
