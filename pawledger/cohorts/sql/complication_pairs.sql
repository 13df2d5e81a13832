-- Per month, animal, treatment and condition, the matching pair with the lowest ids.
-- uses: sited_treatments
SELECT t.*, e.exam_condition_id, c.label AS complication, e.date_time_diagnosed,
       (e.date_created::DATE - t.date_created::DATE)::INT AS days_after
FROM sited_treatments t
JOIN exam_condition e ON e.animal_id = t.animal_id
JOIN ref_code c ON c.code_id = e.condition_id
WHERE t.is_counted AND days_after >= -2
  AND e.date_time_diagnosed BETWEEN t.report_month::TIMESTAMP AND last_day(t.report_month)::TIMESTAMP
QUALIFY row_number() OVER (
    PARTITION BY t.report_month, t.animal_id, t.surgery_type, c.label
    ORDER BY t.exam_treatment_id, e.exam_condition_id) = 1
