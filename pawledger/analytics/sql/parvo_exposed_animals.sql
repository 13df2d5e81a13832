-- uses: disease_diagnoses, room_stays
WITH parvo AS (
    SELECT animal_id, date_time_diagnosed AS found FROM disease_diagnoses WHERE disease = 'parvo' AND found IS NOT NULL
), shedding AS MATERIALIZED (
    SELECT animal_id, location_id, greatest(start_time, found - INTERVAL 96 HOUR) AS sheds_from,
           least(end_time, found + INTERVAL 336 HOUR) AS sheds_until
    FROM parvo JOIN room_stays USING (animal_id)
    WHERE sheds_from < sheds_until
), contacts AS (
    SELECT own.animal_id, other.animal_id AS source_id, own.location_id,
           greatest(own.start_time, other.sheds_from) AS began
    FROM shedding other
    JOIN room_stays own ON own.location_id = other.location_id AND own.animal_id <> other.animal_id
    WHERE began < least(own.end_time, other.sheds_until)
), exposed AS (
    SELECT animal_id, min(began) AS first_exposure, count(DISTINCT source_id) AS source_animals,
           count(DISTINCT location_id) AS rooms
    FROM contacts GROUP BY ALL
)
SELECT e.*, EXISTS (
    SELECT 1 FROM parvo p
    WHERE p.animal_id = e.animal_id AND p.found > e.first_exposure
      AND p.found <= e.first_exposure + INTERVAL 336 HOUR) AS fell_ill
FROM exposed e
