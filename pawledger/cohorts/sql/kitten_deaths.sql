-- uses: kitten_candidate_deaths, kitten_bands
SELECT month_start AS report_month, animal_id, age_group, outcome, outcome_date, intake_type,
       tin_date_created::DATE AS intake_date
FROM kitten_candidate_deaths LEFT JOIN kitten_bands USING (weeks)
WHERE outcome_date BETWEEN month_start AND last_day(month_start)
QUALIFY row_number() OVER (
    PARTITION BY month_start, animal_id, age_group
    ORDER BY outcome_date DESC, tin_date_created DESC, in_primary_key DESC) = 1
