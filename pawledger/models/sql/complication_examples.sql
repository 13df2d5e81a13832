-- The surgeries that the complication risk is scored on, with what happened.
-- uses: complication_followup_30_days
SELECT exam_treatment_id, animal_id, (complications > 0)::INT AS complicated
FROM complication_followup_30_days
WHERE surgery_date BETWEEN DATE '2025-01-01' AND DATE '2025-11-30'
