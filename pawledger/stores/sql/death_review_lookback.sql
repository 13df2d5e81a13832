WITH deaths AS (
    SELECT animal_id, max(tout_date_created) AS death_time
    FROM txn_visit
    WHERE outcome_type IN ('Died', 'PreEuthanasia') AND tout_date_created::DATE BETWEEN '2025-07-01' AND '2025-09-30'
    GROUP BY ALL
), statuses AS (
    SELECT animal_id, count(*) AS status_rows, max(last_updated) FILTER (status = 'A') AS last_active,
           max(last_updated) FILTER (status = 'I') AS last_inactive
    FROM deaths JOIN history_status USING (animal_id)
    WHERE last_updated > death_time - INTERVAL 5 YEAR AND last_updated <= death_time
    GROUP BY ALL
), moves AS (
    SELECT animal_id, count(*) AS location_rows, count(DISTINCT location) AS places,
           first(location ORDER BY last_updated DESC, location_id DESC) FILTER (location IS NOT NULL) AS last_location
    FROM deaths JOIN history_location USING (animal_id) LEFT JOIN ref_locations USING (location_id)
    WHERE last_updated > death_time - INTERVAL 5 YEAR AND last_updated <= death_time
    GROUP BY ALL
)
SELECT animal_id, death_time, coalesce(status_rows, 0) AS status_rows, coalesce(location_rows, 0) AS location_rows,
       last_active, last_inactive, coalesce(places, 0) AS places, last_location
FROM deaths LEFT JOIN statuses USING (animal_id) LEFT JOIN moves USING (animal_id)
