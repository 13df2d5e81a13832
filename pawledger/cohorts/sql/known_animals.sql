-- Animals whose species is in the code table.
SELECT a.animal_id, a.name, a.sex, a.date_of_birth, a.date_of_birth::DATE AS birth_date, c.label AS species,
       CASE WHEN c.label IN ('Cat', 'Dog') THEN c.label ELSE 'Special Species' END AS species_bucket,
       -- Weeks are numbered from a Sunday, so a difference of two numbers counts the Sundays crossed.
       (a.date_of_birth::DATE - DATE '0001-01-07') // 7 AS birth_week
FROM animal a JOIN ref_code c ON c.code_id = a.species_id
