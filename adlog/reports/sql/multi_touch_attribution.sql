-- uses: conversion_touches
SELECT advertiser_id, site_id, fsum(1 / touches) AS linear_conversions, fsum(weight / weights) AS decay_conversions,
       fsum(coalesce(revenue, 0)::DOUBLE / touches) AS linear_revenue
FROM (
    SELECT *, pow(0.5, lag_seconds / 604800) AS weight,
           count(*) OVER (PARTITION BY conversion_id) AS touches,
           sum(weight) OVER (PARTITION BY conversion_id) AS weights
    FROM conversion_touches
)
GROUP BY ALL
