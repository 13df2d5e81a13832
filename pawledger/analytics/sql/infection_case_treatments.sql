-- uses: infection_cases
WITH cases AS (
    SELECT disease, year(report_month)::INT AS case_year, species, animal_id, min(exam_date) AS case_date
    FROM infection_cases
    GROUP BY disease, report_month, species, animal_id
), doses AS (
    SELECT DISTINCT animal_id, medication, status_date_time FROM exam_treatment WHERE medication IS NOT NULL
), treated AS (
    SELECT c.*, medication, count(*) AS doses, min(status_date_time::DATE - case_date) AS wait
    FROM (SELECT *, count(*) OVER (PARTITION BY disease, case_year, species) AS cases FROM cases) c
    JOIN doses USING (animal_id)
    WHERE status_date_time::DATE - case_date BETWEEN 0 AND 14
    GROUP BY ALL
)
SELECT disease, case_year, species, medication, cases, count(*) AS treated_cases, sum(doses)::BIGINT AS doses,
       100 * count(*) / cases AS treated_percent, avg(wait) AS mean_days_to_first_dose
FROM treated
GROUP BY disease, case_year, species, medication, cases
