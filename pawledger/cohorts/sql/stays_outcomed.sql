-- uses: history_months, visit_ends
WITH candidates AS (
    SELECT m.month_end, v.animal_id, v.outcome_type, v.tin_date_created AS intake_time, v.end_time
    FROM visit_ends v
    JOIN history_months m ON v.tin_date_created BETWEEN m.month_start::TIMESTAMP AND m.month_end::TIMESTAMP
    WHERE v.is_intake AND v.end_time::DATE BETWEEN m.month_start AND m.month_end
    UNION ALL
    SELECT m.month_end, v.animal_id, v.outcome_type,
           (SELECT max(i.tin_date_created) FROM visit_ends i
            WHERE i.animal_id = v.animal_id AND i.is_intake AND i.tin_date_created < m.month_start::TIMESTAMP),
           v.end_time
    FROM visit_ends v
    JOIN history_months m ON v.end_time BETWEEN m.month_start::TIMESTAMP AND m.month_end::TIMESTAMP
    WHERE v.outcome_type IN ('PreEuthanasia', 'Adoption', 'Died', 'ReturnToOwner', 'TransferOut')
      AND EXISTS (
          SELECT 1 FROM history_status h
          WHERE h.animal_id = v.animal_id AND h.status = 'I'
            AND h.last_updated > m.month_end - INTERVAL 5 YEAR AND h.last_updated <= m.month_end::TIMESTAMP)
), stays AS (
    SELECT month_end, animal_id, coalesce(outcome_type, 'No Outcome Yet') AS outcome,
           max(intake_time)::DATE AS intake_date, max(end_time)::DATE AS outcome_date
    FROM candidates
    WHERE end_time::DATE >= intake_time::DATE
    GROUP BY ALL
), placed AS (
    SELECT s.month_end, s.animal_id, s.outcome, l.location,
           coalesce(lead(h.last_updated::DATE) OVER (
               PARTITION BY s.month_end, s.animal_id, s.outcome ORDER BY h.last_updated, h.location_id),
               s.outcome_date)
           - h.last_updated::DATE AS days
    FROM stays s
    JOIN history_location h ON h.animal_id = s.animal_id
    JOIN ref_locations l ON l.location_id = h.location_id
    WHERE h.last_updated > s.intake_date::TIMESTAMP AND h.last_updated <= s.month_end::TIMESTAMP
      AND h.last_updated::DATE <= s.outcome_date
), fostered AS (
    SELECT month_end, animal_id, outcome, sum(days) AS days FROM placed WHERE location = 'Fosters' GROUP BY ALL
)
SELECT month_end AS report_date, animal_id, outcome, intake_date, outcome_date,
       (outcome_date - intake_date)::INT AS total_days, coalesce(days, 0)::INT AS foster_days,
       total_days - foster_days AS shelter_days,
       CASE WHEN last_day(intake_date) = month_end THEN 'New Intake' ELSE 'Already in Shelter' END AS stay_type
FROM stays LEFT JOIN fostered USING (month_end, animal_id, outcome)
