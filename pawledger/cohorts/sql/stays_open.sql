-- uses: history_months, visit_ends
WITH fresh AS (
    SELECT m.month_end, v.animal_id, max(v.tin_date_created)::DATE AS intake_date
    FROM visit_ends v
    JOIN history_months m ON v.tin_date_created BETWEEN m.month_start::TIMESTAMP AND m.month_end::TIMESTAMP
    WHERE v.is_intake AND coalesce(v.end_time::DATE > m.month_end, true)
    GROUP BY ALL
), earlier AS (
    SELECT m.month_end, v.animal_id, max(v.tin_date_created)::DATE AS intake_date
    FROM visit_ends v JOIN history_months m ON v.tin_date_created < m.month_start::TIMESTAMP
    WHERE v.is_intake
    GROUP BY ALL
), unfinished AS (
    SELECT m.month_end, v.animal_id
    FROM visit_ends v JOIN history_months m ON coalesce(v.end_time, 'infinity') > m.month_end::TIMESTAMP
), active AS (
    SELECT m.month_end, h.animal_id
    FROM history_status h
    JOIN history_months m
      ON h.last_updated > m.month_end - INTERVAL 5 YEAR AND h.last_updated <= m.month_end::TIMESTAMP
    GROUP BY ALL
    HAVING max(h.last_updated) = max(h.last_updated) FILTER (h.status = 'A')
), stays AS (
    SELECT *, 'New Intake' AS stay_type FROM fresh
    UNION ALL
    SELECT *, 'Already in Shelter' FROM earlier
    SEMI JOIN unfinished USING (month_end, animal_id)
    SEMI JOIN active USING (month_end, animal_id)
    ANTI JOIN fresh USING (month_end, animal_id)
), placed AS (
    SELECT s.month_end, s.animal_id, l.location,
           coalesce(lead(h.last_updated::DATE) OVER (
               PARTITION BY s.month_end, s.animal_id ORDER BY h.last_updated, h.location_id), s.month_end)
           - h.last_updated::DATE AS days
    FROM stays s
    JOIN history_location h ON h.animal_id = s.animal_id
    JOIN ref_locations l ON l.location_id = h.location_id
    WHERE h.last_updated > s.intake_date::TIMESTAMP AND h.last_updated <= s.month_end::TIMESTAMP
), fostered AS (
    SELECT month_end, animal_id, sum(days) AS days FROM placed WHERE location = 'Fosters' GROUP BY ALL
)
SELECT month_end AS report_date, animal_id, intake_date, (month_end - intake_date)::INT AS total_days,
       coalesce(days, 0)::INT AS foster_days, total_days - foster_days AS shelter_days, stay_type
FROM stays LEFT JOIN fostered USING (month_end, animal_id)
