-- uses: record_verdicts, name_facts
SELECT feed, (file_date - event_time::DATE)::INT AS days_late, count(*) AS records,
       sum(records) OVER (PARTITION BY feed ORDER BY days_late) / sum(records) OVER (PARTITION BY feed)
           AS cumulative_share
FROM record_verdicts JOIN name_facts ON name = file_name
WHERE reason IS NULL AND file_date IS NOT NULL
GROUP BY 1, 2
