SELECT animal_id, coalesce(v.n, 0) AS visit_rows, coalesce(r.n, 0) AS register_rows, visit_time, register_time,
       (register_time::DATE - visit_time::DATE)::INT AS days_apart,
       CASE WHEN r.n IS NULL THEN 'visit_only' WHEN v.n IS NULL THEN 'register_only'
            WHEN days_apart IS NULL THEN 'undated' WHEN days_apart = 0 THEN 'agreed'
            ELSE 'dates_differ' END AS finding
FROM (
    SELECT animal_id, count(*) AS n, min(tout_date_created) AS visit_time
    FROM txn_visit WHERE outcome_type = 'PreEuthanasia' GROUP BY ALL
) v FULL JOIN (
    SELECT animal_id, count(*) AS n, min(record_time) AS register_time
    FROM outcome_record WHERE record_type = 'Euthanasia' GROUP BY ALL
) r USING (animal_id)
