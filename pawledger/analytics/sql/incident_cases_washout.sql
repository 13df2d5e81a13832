-- uses: disease_diagnoses
WITH RECURSIVE numbered AS (
    SELECT exam_condition_id, animal_id, disease, date_time_diagnosed::DATE AS found_on,
           row_number() OVER (PARTITION BY animal_id, disease ORDER BY date_time_diagnosed, exam_condition_id) AS n
    FROM disease_diagnoses
    WHERE date_time_diagnosed IS NOT NULL
), walked AS (
    SELECT animal_id, disease, n, exam_condition_id, found_on AS case_date FROM numbered WHERE n = 1
    UNION ALL
    SELECT d.animal_id, d.disease, d.n,
           CASE WHEN d.found_on - w.case_date >= 21 THEN d.exam_condition_id ELSE w.exam_condition_id END,
           CASE WHEN d.found_on - w.case_date >= 21 THEN d.found_on ELSE w.case_date END
    FROM walked w JOIN numbered d ON d.animal_id = w.animal_id AND d.disease = w.disease AND d.n = w.n + 1
)
SELECT exam_condition_id, animal_id, disease, case_date,
       (row_number() OVER (PARTITION BY animal_id, disease ORDER BY case_date))::INT AS case_number,
       count(*) - 1 AS rechecks
FROM walked
GROUP BY exam_condition_id, animal_id, disease, case_date
