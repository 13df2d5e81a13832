WITH moves AS (
    SELECT animal_id, last_updated AS start_time, location_id, location
    FROM history_location JOIN ref_locations USING (location_id)
    WHERE last_updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY animal_id, last_updated ORDER BY location_id DESC) = 1
), stays AS (
    SELECT m.*,
           least(lead(start_time) OVER history, (
               SELECT min(v.tout_date_created) FROM txn_visit v
               WHERE v.animal_id = m.animal_id AND v.tout_date_created >= m.start_time)) AS end_time,
           lead(location_id) OVER history AS next_location_id
    FROM moves m
    WINDOW history AS (PARTITION BY animal_id ORDER BY start_time)
)
SELECT animal_id, start_time, location_id, location, end_time,
       (end_time::DATE - start_time::DATE)::INT AS stay_days, next_location_id
FROM stays
