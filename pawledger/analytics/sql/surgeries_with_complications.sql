-- Every surgery paired with each complication that the animal had 0 through 30 days later.
SELECT t.exam_treatment_id, t.status_date_time, t.performed_by, e.exam_condition_id, e.date_time_diagnosed,
       c.label AS complication, (e.date_time_diagnosed::DATE - t.status_date_time::DATE)::INT AS days_after
FROM exam_treatment t
JOIN exam_condition e ON e.animal_id = t.animal_id
JOIN ref_code c ON c.code_id = e.condition_id
WHERE t.medication IN (SELECT label FROM ref_code WHERE kind = 'surgery')
  AND c.label IN ('Incision complications', 'Surgical complication', 'Anesthetic complication',
                  'Anesthetic arrest', 'Dehiscence, dental', 'Ranula')
  AND days_after BETWEEN 0 AND 30
