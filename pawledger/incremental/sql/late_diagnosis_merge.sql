SELECT date_trunc('month', date_time_diagnosed)::DATE AS diagnosis_month, label AS condition,
       count(*) AS diagnoses, count(*) FILTER (date_created::DATE > last_day(date_time_diagnosed)) AS late_diagnoses,
       max(CASE WHEN date_created >= TIMESTAMP '2025-12-01' THEN 4 WHEN date_created >= TIMESTAMP '2025-11-01' THEN 3
                WHEN date_created >= TIMESTAMP '2025-10-01' THEN 2 ELSE 1 END) AS last_batch
FROM exam_condition JOIN ref_code ON code_id = condition_id
WHERE date_time_diagnosed IS NOT NULL
GROUP BY ALL
