-- Dated treatments at a known site, of animals of known species, with everything the reports say about them.
-- uses: known_animals
SELECT t.exam_treatment_id, t.exam_id, t.animal_id, t.date_created, a.name, a.date_of_birth, a.species,
       a.species_bucket, a.sex, t.medication AS surgery_type, t.status_date_time AS surgery_time,
       t.status_date_time::DATE AS surgery_date, date_trunc('month', t.status_date_time)::DATE AS report_month,
       CASE WHEN a.sex = 'U' AND t.medication = 'Ovariohysterectomy' THEN 'F'
            WHEN a.sex = 'U' AND t.medication = 'Orchidectomy' THEN 'M' ELSE a.sex END AS repaired_sex,
       CASE WHEN t.medication = 'Ovariohysterectomy' THEN 'Spay'
            WHEN t.medication LIKE 'Orchidectomy%' THEN 'Neuter'
            WHEN t.medication LIKE 'Dental%' THEN 'Dental' ELSE 'Other' END AS surgery_category,
       CASE WHEN site.label IN ('Main Shelter', 'Adoption Centre') THEN 'Shelter'
            WHEN site.label IN ('Public Clinic', 'Spay Neuter Clinic', 'Rescue Clinic') THEN 'Public'
       END AS site_group,
       surgeon.name_first || ' ' || surgeon.name_last AS surgeon_name,
       assistant.name_first || ' ' || assistant.name_last AS assistant_name,
       t.medication IN (SELECT label FROM ref_code WHERE kind = 'surgery') AS is_listed,
       t.medication IN ('COHAT', 'Dental COHAT (Lv 1-3)', 'Dental COHAT (Lv 4-5)', 'Dental Extraction',
                        'Dental Extraction, Difficult') AS is_dental,
       t.status_date_time <= last_day(t.status_date_time)::TIMESTAMP
       AND t.animal_id NOT IN (
           SELECT animal_id FROM history_location JOIN ref_locations USING (location_id)
           GROUP BY animal_id HAVING bool_and(location = 'Off Site Clinic')) AS is_counted
FROM exam_treatment t
JOIN known_animals a ON a.animal_id = t.animal_id
JOIN ref_code site ON site.code_id = t.site_id
LEFT JOIN ref_code surgeon ON surgeon.code_id = t.performed_by
LEFT JOIN ref_code assistant ON assistant.code_id = t.assistant_id
WHERE t.status_date_time IS NOT NULL
