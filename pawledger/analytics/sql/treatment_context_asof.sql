-- uses: shelter_intakes
WITH intakes AS (
    SELECT animal_id, tin_date_created, max(in_primary_key) AS in_primary_key
    FROM shelter_intakes WHERE tin_date_created IS NOT NULL GROUP BY ALL
), stages AS (
    SELECT animal_id, last_updated, min(label) AS stage
    FROM history_status JOIN ref_code ON code_id = stage_id WHERE last_updated IS NOT NULL GROUP BY ALL
), moves AS (
    SELECT animal_id, last_updated, max(location_id) AS location_id
    FROM history_location JOIN ref_locations USING (location_id) WHERE last_updated IS NOT NULL GROUP BY ALL
)
SELECT t.exam_treatment_id, t.animal_id, i.in_primary_key,
       (t.status_date_time::DATE - i.tin_date_created::DATE)::INT AS days_since_intake, s.stage, m.location_id
FROM exam_treatment t
ASOF LEFT JOIN intakes i ON i.animal_id = t.animal_id AND t.status_date_time > i.tin_date_created
ASOF LEFT JOIN stages s ON s.animal_id = t.animal_id AND t.status_date_time > s.last_updated
ASOF LEFT JOIN moves m ON m.animal_id = t.animal_id AND t.status_date_time > m.last_updated
