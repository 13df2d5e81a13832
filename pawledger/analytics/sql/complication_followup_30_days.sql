-- uses: surgeries_with_complications
SELECT t.exam_treatment_id, t.animal_id, t.medication AS surgery_type, t.status_date_time::DATE AS surgery_date,
       count(c.exam_condition_id) OVER (PARTITION BY t.exam_treatment_id) AS complications,
       c.complication AS first_complication, c.days_after AS days_to_first,
       last_day(c.date_time_diagnosed) > last_day(t.status_date_time) AS in_later_month
FROM exam_treatment t LEFT JOIN surgeries_with_complications c ON c.exam_treatment_id = t.exam_treatment_id
WHERE t.status_date_time IS NOT NULL AND t.medication IN (SELECT label FROM ref_code WHERE kind = 'surgery')
QUALIFY row_number() OVER (PARTITION BY t.exam_treatment_id ORDER BY c.date_time_diagnosed, c.exam_condition_id) = 1
