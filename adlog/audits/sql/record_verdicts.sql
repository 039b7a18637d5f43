-- uses: event_fields
SELECT feed, file_name, line_no,
       max(CASE WHEN is_time AND regexp_full_match(
               cleaned, '\d\d?/\d\d?/[1-9]\d{3} (0?[1-9]|1[012]):[0-5]?\d:[0-5]?\d [aApP][mM]')
           THEN try_strptime(upper(cleaned), '%m/%d/%Y %I:%M:%S %p') END) AS event_time,
       CASE WHEN bool_or(too_long) THEN 'too_many_fields'
            WHEN bool_or(raw IS NULL) THEN 'missing_column'
            WHEN bool_or(feed = 'Standard' AND column_name = 'AdvertiserID'
                         AND NOT regexp_full_match(cleaned, ' *[+-]?\d+ *')) THEN 'bad_advertiser'
            WHEN event_time IS NULL THEN 'bad_time' END AS reason
FROM event_fields
GROUP BY feed, file_name, line_no
