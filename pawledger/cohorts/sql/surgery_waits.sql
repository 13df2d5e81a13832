-- uses: known_animals, shelter_intakes
WITH surgeries AS (
    SELECT t.exam_treatment_id, t.animal_id, t.medication, t.status_date_time AS surgery_time,
           date_trunc('month', t.status_date_time)::DATE AS report_month, v.intake_type, v.intake_week,
           v.tin_date_created AS intake_time,
           CASE WHEN t.medication = 'Ovariohysterectomy' THEN 'Spay'
                WHEN t.medication IN ('Orchidectomy', 'Orchidectomy, cryptorchid') THEN 'Neuter'
                WHEN t.medication IN (
                    'COHAT', 'Dental COHAT (Lv 1-3)', 'Dental COHAT (Lv 4-5)', 'Dental Extraction',
                    'Dental Extraction, Difficult', 'Dental Dehiscence Repair') THEN 'Dental'
           END AS surgery_category
    FROM exam_treatment t JOIN shelter_intakes v ON v.animal_id = t.animal_id
    WHERE surgery_category IS NOT NULL AND t.status_date_time::DATE < last_day(t.status_date_time)
      AND v.tin_date_created >= TIMESTAMP '2019-01-01' AND v.tin_date_created < t.status_date_time
    QUALIFY row_number() OVER (
        PARTITION BY t.exam_treatment_id ORDER BY v.tin_date_created DESC, v.in_primary_key DESC) = 1
)
SELECT s.report_month, s.animal_id, s.surgery_category, a.species, s.medication, s.surgery_time, s.intake_type,
       s.intake_time, (s.intake_week - a.birth_week)::INT AS intake_age, c.label AS stage,
       h.last_updated AS stage_time, (s.surgery_time::DATE - s.intake_time::DATE)::INT AS wait_days,
       CASE s.surgery_category WHEN 'Spay' THEN 8 WHEN 'Neuter' THEN 7 ELSE 14 END AS goal_days
FROM surgeries s
JOIN known_animals a ON a.animal_id = s.animal_id
JOIN history_status h ON h.animal_id = s.animal_id AND date_trunc('month', h.last_updated)::DATE = s.report_month
JOIN ref_code c ON c.code_id = h.stage_id
WHERE a.species IN ('Cat', 'Dog', 'Rabbit') AND intake_age >= 7
  AND c.label IN ('Post -Op', 'Evaluate') AND h.last_updated::DATE < last_day(h.last_updated)
QUALIFY row_number() OVER (
    PARTITION BY s.report_month, s.animal_id, s.surgery_category
    ORDER BY s.surgery_time, s.medication, c.label <> 'Post -Op', h.last_updated) = 1
