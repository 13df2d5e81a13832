-- uses: disease_diagnoses
WITH placed AS (
    SELECT d.disease, year(d.date_time_diagnosed)::INT AS diagnosis_year, d.animal_id, location_id, location
    FROM disease_diagnoses d
    JOIN history_location h ON h.animal_id = d.animal_id
    JOIN ref_locations USING (location_id)
    WHERE h.last_updated <= d.date_time_diagnosed - to_days(d.incubation_days)
    QUALIFY row_number() OVER (PARTITION BY d.exam_condition_id ORDER BY h.last_updated DESC, location_id DESC) = 1
), counted AS (
    SELECT disease, diagnosis_year, location_id, location, count(*) AS diagnoses,
           count(DISTINCT animal_id) AS animals
    FROM placed GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY disease, diagnosis_year ORDER BY animals DESC))::INT AS location_rank
FROM counted
