-- uses: known_animals, month_start_inventory, infection_intake_cohort
WITH at_risk AS (
    SELECT unnest(['uri', 'ringworm', 'parvo', 'diarrhea']) AS disease, report_month, animal_id, stage,
           stage_time::DATE AS stage_date, intake_time
    FROM month_start_inventory
    UNION ALL
    SELECT disease, report_month, animal_id, 'Intake', report_month, intake_time
    FROM infection_intake_cohort
    WHERE year(report_month) BETWEEN 2019 AND 2025
)
SELECT disease, report_month, animal_id, stage, name, species, birth_date, stage_date,
       intake_time::DATE AS intake_date,
       CASE WHEN (report_month - DATE '0001-01-07') // 7 - birth_week >= 20 THEN 'Adult'
            WHEN species = 'Cat' THEN 'Kitten' ELSE 'Puppy' END AS age_group
FROM at_risk JOIN known_animals USING (animal_id)
