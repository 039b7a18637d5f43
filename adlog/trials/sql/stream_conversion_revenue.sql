-- uses: conversion_load
SELECT advertiser_id, conversion_date::DATE AS conversion_day, count(*) AS conversions, sum(revenue) AS revenue
FROM conversion_load
GROUP BY ALL
