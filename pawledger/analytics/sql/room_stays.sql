-- Finished stays in rooms of the shelter.
-- uses: location_stays
SELECT * FROM location_stays WHERE start_time < end_time AND location NOT IN ('Fosters', 'Off Site Clinic')
