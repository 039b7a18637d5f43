-- uses: user_events
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS active_users,
       active_users / first_value(active_users) OVER (PARTITION BY cohort_week ORDER BY weeks_later) AS retention
FROM (
    SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM (SELECT DISTINCT user_id, date_trunc('week', event_date)::DATE AS week FROM user_events)
)
GROUP BY 1, 2
