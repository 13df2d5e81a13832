-- uses: infection_cases, infection_population, surgery_complications, surgeries_performed
-- uses: dental_complications, dental_surgeries, kitten_deaths, kitten_mortality_rows
-- uses: stays_outcomed, stays_open, surgery_waits, delayed_euthanasia_report
WITH written AS (
    SELECT disease AS report, 'numerator' AS dataset, report_month, animal_id FROM infection_cases
    UNION ALL SELECT disease, 'denominator', report_month, animal_id FROM infection_population
    UNION ALL SELECT 'surgery', 'numerator', report_month, animal_id FROM surgery_complications
    UNION ALL SELECT 'surgery', 'denominator', report_month, animal_id FROM surgeries_performed
    UNION ALL SELECT 'dental', 'numerator', report_month, animal_id FROM dental_complications
    UNION ALL SELECT 'dental', 'denominator', report_month, animal_id FROM dental_surgeries
    UNION ALL SELECT 'kitten', 'numerator', report_month, animal_id FROM kitten_deaths
    UNION ALL SELECT 'kitten', 'denominator', report_month, animal_id FROM kitten_mortality_rows
    UNION ALL SELECT 'stay', 'outcomed', report_date, animal_id FROM stays_outcomed
    UNION ALL SELECT 'stay', 'open', report_date, animal_id FROM stays_open
    UNION ALL SELECT 'wait', 'detail', report_month, animal_id FROM surgery_waits
    UNION ALL SELECT 'euthanasia', 'detail', report_month, animal_id FROM delayed_euthanasia_report
              WHERE month(report_month) = 12
), datasets AS (
    SELECT report, unnest(['numerator', 'denominator']) AS dataset
    FROM unnest(['uri', 'ringworm', 'parvo', 'diarrhea', 'surgery', 'dental', 'kitten']) AS t(report)
    UNION ALL
    VALUES ('stay', 'outcomed'), ('stay', 'open'), ('wait', 'detail'), ('euthanasia', 'detail')
)
SELECT report, dataset, DATE '2025-12-01' AS report_month, count(animal_id) AS row_count,
       count(DISTINCT animal_id) AS animals
FROM datasets LEFT JOIN (SELECT * FROM written WHERE year(report_month) = 2025) USING (report, dataset)
GROUP BY report, dataset
