-- uses: care_days
WITH present AS (
    SELECT care_day AS census_date, species_bucket AS species, animal_id,
           lag(care_day) OVER days IS DISTINCT FROM care_day - 1 AS arrives,
           lead(care_day) OVER days IS DISTINCT FROM care_day + 1 AS departs
    FROM care_days
    WINDOW days AS (PARTITION BY animal_id ORDER BY care_day)
), cells AS (
    SELECT d::DATE AS census_date, unnest(['Cat', 'Dog', 'Special Species']) AS species
    FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) AS t(d)
)
SELECT census_date, species, count(animal_id) AS in_care, count(*) FILTER (arrives) AS arrivals,
       count(*) FILTER (departs) AS departures
FROM cells LEFT JOIN present USING (census_date, species)
GROUP BY ALL
