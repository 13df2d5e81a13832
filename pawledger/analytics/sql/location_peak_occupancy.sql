-- uses: location_stays
WITH in_years AS (
    SELECT *, greatest(start_time, make_date(occupancy_year, 1, 1)::TIMESTAMP) AS present_from
    FROM (SELECT *, unnest(generate_series(year(start_time), year(end_time)))::INT AS occupancy_year
          FROM location_stays)
    WHERE present_from < end_time
), occupancy AS (
    SELECT i.location_id, i.occupancy_year, i.location, count(*) AS peak_animals, i.present_from AS peak_time
    FROM (SELECT DISTINCT location_id, occupancy_year, location, present_from FROM in_years) i
    JOIN location_stays s
      ON s.location_id = i.location_id AND s.start_time <= i.present_from AND i.present_from < s.end_time
    GROUP BY ALL
)
SELECT *
FROM occupancy
JOIN (SELECT location_id, occupancy_year, count(DISTINCT animal_id) AS animals FROM in_years GROUP BY ALL)
     USING (location_id, occupancy_year)
QUALIFY row_number() OVER (PARTITION BY location_id, occupancy_year ORDER BY peak_animals DESC, peak_time) = 1
