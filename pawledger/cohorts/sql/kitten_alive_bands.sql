-- uses: known_animals, shelter_intakes, history_months, kitten_candidate_deaths, kitten_bands
WITH checked AS (
    SELECT m.month_start, v.*, a.birth_week, v.intake_week - a.birth_week AS intake_age,
           m.month_end + unnest([0, 7, 14, 21, 27]) AS check_day
    FROM shelter_intakes v
    JOIN known_animals a USING (animal_id)
    JOIN history_months m ON v.tin_date_created BETWEEN m.month_end - INTERVAL 5 MONTH AND m.month_end::TIMESTAMP
    WHERE a.species = 'Cat' AND v.tout_date_created >= m.month_end::TIMESTAMP
)
SELECT c.month_start AS report_month, c.animal_id, b.age_group, c.intake_type,
       c.tin_date_created::DATE AS intake_date, c.intake_age::INT AS intake_age
FROM checked c
JOIN kitten_bands b ON b.weeks = (c.check_day - DATE '0001-01-07') // 7 - c.birth_week
WHERE c.intake_age BETWEEN 0 AND 20
  AND (c.tout_date_created::DATE - DATE '0001-01-07') // 7 >= (c.check_day - DATE '0001-01-07') // 7
  AND NOT EXISTS (
      SELECT 1 FROM kitten_candidate_deaths d
      WHERE d.month_start = c.month_start AND d.animal_id = c.animal_id AND d.outcome_date < c.check_day)
QUALIFY row_number() OVER (
    PARTITION BY c.month_start, c.animal_id, b.age_group
    ORDER BY c.tin_date_created DESC, c.in_primary_key DESC) = 1
