WITH happenings (event_kind, event_time) AS (
    SELECT 'intake', tin_date_created FROM txn_visit
    UNION ALL SELECT 'outcome', tout_date_created FROM txn_visit
    UNION ALL SELECT 'diagnosis', date_created FROM exam_condition
    UNION ALL SELECT 'treatment', status_date_time FROM exam_treatment
    UNION ALL SELECT 'status', last_updated FROM history_status
)
SELECT event_kind, date_trunc('month', event_time)::DATE AS report_month, count(*) AS full_month,
       count(*) FILTER (event_time <= last_day(event_time)::TIMESTAMP) AS through_midnight,
       count(*) FILTER (event_time < last_day(event_time)::TIMESTAMP) AS before_last_day,
       100 * (full_month - through_midnight) / full_month AS lost_percent
FROM happenings
WHERE event_time IS NOT NULL
GROUP BY event_kind, report_month
