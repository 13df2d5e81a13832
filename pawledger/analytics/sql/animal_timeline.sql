WITH happenings (animal_id, event_time, kind_order, event_kind, detail) AS (
    SELECT animal_id, tin_date_created, 1, 'intake', intake_type FROM txn_visit
    UNION
    SELECT animal_id, last_updated, 2, 'move', location
    FROM history_location LEFT JOIN ref_locations USING (location_id)
    UNION
    SELECT animal_id, last_updated, 3, 'status', label FROM history_status LEFT JOIN ref_code ON code_id = stage_id
    UNION
    SELECT animal_id, date_time_diagnosed, 4, 'diagnosis', label
    FROM exam_condition LEFT JOIN ref_code ON code_id = condition_id
    UNION
    SELECT animal_id, status_date_time, 5, 'treatment', medication FROM exam_treatment
    UNION
    SELECT animal_id, tout_date_created, 6, 'outcome', outcome_type FROM txn_visit
)
SELECT animal_id, row_number() OVER history AS event_number, event_time, event_kind, detail,
       (event_time::DATE - lag(event_time::DATE) OVER history)::INT AS days_since_previous,
       count(*) FILTER (event_kind = 'intake') OVER history AS intakes_so_far
FROM happenings
WHERE event_time IS NOT NULL
WINDOW history AS (PARTITION BY animal_id ORDER BY event_time, kind_order, detail NULLS LAST)
