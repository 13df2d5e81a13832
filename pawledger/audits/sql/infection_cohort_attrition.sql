-- uses: known_animals, shelter_intakes, disease_diagnoses
WITH visits AS (
    SELECT unnest(['uri', 'ringworm', 'parvo', 'diarrhea']) AS disease, *,
           date_trunc('month', tin_date_created)::DATE AS report_month
    FROM txn_visit LEFT JOIN known_animals USING (animal_id)
    WHERE tin_date_created IS NOT NULL
), completed AS (
    SELECT DISTINCT operation_record_id AS in_primary_key, status_date_time AS tin_date_created, true AS is_completed
    FROM intake_status_history JOIN ref_code ON code_id = status_id AND label = 'Completed'
), arrived_infected AS (
    SELECT DISTINCT disease, animal_id, date_trunc('month', date_created)::DATE AS report_month, true AS is_infected
    FROM disease_diagnoses JOIN shelter_intakes USING (animal_id)
    WHERE condition NOT LIKE 'Panleukopenia%' AND date_created <= last_day(date_created)::TIMESTAMP
      AND date_created > tin_date_created AND date_created::DATE - tin_date_created::DATE < incubation_days
), screened AS (
    SELECT *, CASE WHEN in_primary_key NOT IN (SELECT in_primary_key FROM shelter_intakes) THEN 'other_type'
                   WHEN species IS NULL OR species NOT IN ('Cat', 'Dog') THEN 'other_species'
                   WHEN birth_date IS NULL THEN 'no_birth_date'
                   WHEN tin_date_created > last_day(report_month)::TIMESTAMP THEN 'month_end'
                   WHEN tin_date_created = last_day(report_month)::TIMESTAMP AND disease != 'diarrhea' THEN 'month_end'
                   WHEN is_completed IS NULL THEN 'not_completed'
                   WHEN is_infected THEN 'arrived_infected' END AS removed_as
    FROM visits
    LEFT JOIN completed USING (in_primary_key, tin_date_created)
    LEFT JOIN arrived_infected USING (disease, animal_id, report_month)
), ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY disease, animal_id, report_month, removed_as
               ORDER BY tin_date_created DESC, in_primary_key DESC) AS nth_latest
    FROM screened
)
SELECT disease, report_month, coalesce(removed_as, if(nth_latest = 1, 'counted', 'repeat_intake')) AS reason,
       count(*) AS visits, count(DISTINCT animal_id) AS animals
FROM ranked
GROUP BY ALL
