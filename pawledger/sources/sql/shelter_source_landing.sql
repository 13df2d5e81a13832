WITH different_rows AS (
    SELECT 'txn_visit' AS table_name, tin_date_created AS event_time, copies
    FROM (SELECT *, count(*) AS copies FROM txn_visit GROUP BY ALL)
    UNION ALL
    SELECT 'intake_status_history', status_date_time, copies
    FROM (SELECT *, count(*) AS copies FROM intake_status_history GROUP BY ALL)
    UNION ALL
    SELECT 'outcome_record', record_time, copies
    FROM (SELECT *, count(*) AS copies FROM outcome_record GROUP BY ALL)
    UNION ALL
    SELECT 'exam_condition', date_created, copies
    FROM (SELECT *, count(*) AS copies FROM exam_condition GROUP BY ALL)
    UNION ALL
    SELECT 'exam_treatment', status_date_time, copies
    FROM (SELECT *, count(*) AS copies FROM exam_treatment GROUP BY ALL)
    UNION ALL
    SELECT 'history_status', last_updated, copies
    FROM (SELECT *, count(*) AS copies FROM history_status GROUP BY ALL)
    UNION ALL
    SELECT 'history_location', last_updated, copies
    FROM (SELECT *, count(*) AS copies FROM history_location GROUP BY ALL)
)
SELECT table_name, coalesce(strftime(event_time, '%Y-%m'), 'quarantine') AS bucket,
       sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows
FROM different_rows
GROUP BY ALL
