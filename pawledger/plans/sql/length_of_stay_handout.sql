-- uses: length_of_stay_report
WITH lines AS (
    SELECT DISTINCT animal_id AS animalid, nullif(name, '') AS name, species, intake_date AS intakedate,
           outcome_date AS outcomedate, foster_days AS days_in_foster, total_days AS total_los,
           shelter_days AS days_in_shelter, cohort AS outcometype, report_date AS reportdate, stay_type AS type
    FROM length_of_stay_report
)
SELECT CASE WHEN outcometype = 'Outcomed' THEN 'los_outcome_data' ELSE 'los_nonoutcome_data' END AS handout,
       row_number() OVER (
           PARTITION BY outcometype ORDER BY reportdate, animalid, outcomedate, intakedate) AS row_position,
       *
FROM lines
