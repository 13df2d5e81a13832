-- uses: stay_cohorts
SELECT * FROM stay_cohorts WHERE report_date BETWEEN DATE '2025-01-31' AND DATE '2025-09-30'
