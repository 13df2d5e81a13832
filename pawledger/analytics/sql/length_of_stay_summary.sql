-- uses: stay_cohorts
SELECT report_date, cohort, species, count(*) AS stays, count(*) FILTER (foster_days > 0) AS fostered,
       avg(total_days) AS mean_total_days, avg(shelter_days) AS mean_shelter_days,
       list_sort(list(shelter_days))[(count(*) + 1) // 2] AS median_shelter_days,
       list_sort(list(shelter_days))[(9 * count(*) + 9) // 10] AS p90_shelter_days
FROM stay_cohorts
GROUP BY report_date, cohort, species
