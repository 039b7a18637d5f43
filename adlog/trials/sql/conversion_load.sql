-- uses: conversion_records
SELECT * EXCLUDE (file_name, line_no, pending)
FROM conversion_records
WHERE pending AND lower(conversion_id) NOT IN (SELECT lower(conversion_id) FROM conversion_store)
QUALIFY row_number() OVER (PARTITION BY lower(conversion_id) ORDER BY file_name, line_no) = 1
