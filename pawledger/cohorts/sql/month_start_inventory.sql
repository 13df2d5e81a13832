-- uses: known_animals, history_months
WITH usable AS (
    SELECT m.month_start, h.animal_id, a.species, s.label AS stage, h.status, h.last_updated, v.tin_date_created
    FROM history_status h
    JOIN known_animals a ON a.animal_id = h.animal_id
    JOIN ref_code s ON s.code_id = h.stage_id
    LEFT JOIN txn_visit v ON v.animal_id = h.animal_id AND v.in_primary_key = h.operation_primary_id
    JOIN history_months m ON h.last_updated >= m.month_start - INTERVAL 1 YEAR
    WHERE a.species IN ('Cat', 'Dog') AND a.birth_date IS NOT NULL
      AND s.label IN (
          'Released', 'Pre-Euthanasia', 'Foster Program', 'Evaluate', 'Stray Holding - Feline',
          'Stray Holding - Canine', 'Pre-Intake', 'Surgery Needed', 'Pending Behavior Assessment',
          'Bite Quarantine', 'Medical Observation', 'Foster Needed', 'Medical Treatment', 'Behavior Observation')
      AND coalesce(v.intake_type IN ('TransferIn', 'Stray', '[Return]', 'OwnerSurrender'), true)
      AND coalesce(v.tin_date_created >= m.month_start - INTERVAL 1 YEAR, true)
), latest AS (
    SELECT month_start, animal_id,
           max(last_updated) FILTER (last_updated > month_start - INTERVAL 1 YEAR
                                     AND last_updated <= month_start::TIMESTAMP) AS stage_time,
           max(tin_date_created) FILTER (tin_date_created < month_start::TIMESTAMP) AS intake_time
    FROM usable GROUP BY ALL
)
SELECT l.month_start AS report_month, l.animal_id, u.species, min(u.stage) AS stage, l.stage_time, l.intake_time
FROM latest l
JOIN usable u ON u.month_start = l.month_start AND u.animal_id = l.animal_id AND u.last_updated = l.stage_time
WHERE u.status = 'A' AND l.intake_time IS NOT NULL
GROUP BY ALL
