WITH marked AS (
    SELECT animal_id, label AS condition, exam_id, date_time_diagnosed AS found,
           coalesce(date_time_diagnosed > INTERVAL 72 HOUR + lag(date_time_diagnosed) OVER (
               PARTITION BY animal_id, label ORDER BY date_time_diagnosed), true) AS opens
    FROM exam_condition JOIN ref_code ON code_id = condition_id
    WHERE date_time_diagnosed IS NOT NULL
), numbered AS (
    SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY animal_id, condition ORDER BY found))::INT
              AS episode_number
    FROM marked
)
SELECT animal_id, condition, episode_number, min(found) AS first_time, max(found) AS last_time,
       count(*) AS diagnoses, count(DISTINCT exam_id) AS exams
FROM numbered
GROUP BY ALL
