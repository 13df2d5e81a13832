WITH care AS (
    SELECT animal_id, exam_id, date_created AS time, 'diagnosis' AS kind FROM exam_condition
    UNION ALL
    SELECT animal_id, exam_id, status_date_time, 'treatment' FROM exam_treatment
)
SELECT v.in_primary_key, v.animal_id, count(*) FILTER (kind = 'diagnosis') AS diagnoses,
       count(*) FILTER (kind = 'treatment') AS treatments, count(DISTINCT c.exam_id) AS exams,
       min(c.time::DATE - v.tin_date_created::DATE)::INT AS days_to_first_exam
FROM txn_visit v
LEFT JOIN care c ON c.animal_id = v.animal_id AND c.time > v.tin_date_created
                AND c.time::DATE <= coalesce(v.tout_date_created::DATE, 'infinity')
GROUP BY ALL
