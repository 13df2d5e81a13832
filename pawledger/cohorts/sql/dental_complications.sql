-- uses: complication_pairs
WITH thinned AS (
    SELECT exam_treatment_id, exam_condition_id, report_month, animal_id, surgery_type, surgery_date,
           complication, date_time_diagnosed::DATE AS complication_date, days_after
    FROM complication_pairs
    WHERE is_dental
      AND complication IN ('Dehiscence, dental', 'Ranula', 'Incision complications', 'Surgical complication')
    WINDOW listing AS (PARTITION BY report_month ORDER BY animal_id, surgery_type, complication)
    QUALIFY surgery_date - lag(surgery_date) OVER listing > 1
         OR date_time_diagnosed > lag(date_time_diagnosed) OVER listing + INTERVAL 72 HOUR
), closest AS (
    SELECT * FROM thinned
    QUALIFY rank() OVER (PARTITION BY report_month, animal_id, complication ORDER BY days_after) = 1
)
SELECT *, CASE WHEN count(*) OVER (PARTITION BY animal_id, complication, surgery_date) > 1 THEN 'Multiple'
               ELSE 'Dental' END AS refined_category
FROM closest
