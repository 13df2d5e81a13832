WITH lines AS (
    SELECT *, CASE WHEN try_cast(last_visit AS DATE)::VARCHAR = last_visit AND length(last_visit) = 10
                   THEN try_cast(last_visit AS DATE) END AS last_visit_date
    FROM clinic_animal
    WHERE animal_code IS NOT NULL
)
SELECT animal_code, line_id, source_file, animal_name, species, owner_last_name, master_problems, last_visit_date,
       min(source_file) OVER (PARTITION BY animal_code) AS first_file,
       count(*) OVER (PARTITION BY animal_code) AS versions
FROM lines
QUALIFY row_number() OVER (PARTITION BY animal_code ORDER BY last_visit_date DESC NULLS LAST, line_id DESC) = 1
