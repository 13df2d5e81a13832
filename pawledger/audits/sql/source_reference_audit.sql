WITH links (table_name, column_name, target, ids) AS (
    SELECT 'animal', 'species_id', 'ref_code', list(species_id) FROM animal
    UNION ALL SELECT 'txn_visit', 'animal_id', 'animal', list(animal_id) FROM txn_visit
    UNION ALL SELECT 'intake_status_history', 'operation_record_id', 'txn_visit', list(operation_record_id)
              FROM intake_status_history
    UNION ALL SELECT 'intake_status_history', 'status_id', 'ref_code', list(status_id) FROM intake_status_history
    UNION ALL SELECT 'outcome_record', 'animal_id', 'animal', list(animal_id) FROM outcome_record
    UNION ALL SELECT 'exam_condition', 'animal_id', 'animal', list(animal_id) FROM exam_condition
    UNION ALL SELECT 'exam_condition', 'condition_id', 'ref_code', list(condition_id) FROM exam_condition
    UNION ALL SELECT 'exam_treatment', 'animal_id', 'animal', list(animal_id) FROM exam_treatment
    UNION ALL SELECT 'exam_treatment', 'site_id', 'ref_code', list(site_id) FROM exam_treatment
    UNION ALL SELECT 'exam_treatment', 'treatment_id', 'ref_code', list(treatment_id) FROM exam_treatment
    UNION ALL SELECT 'exam_treatment', 'performed_by', 'ref_code', list(performed_by) FROM exam_treatment
    UNION ALL SELECT 'exam_treatment', 'assistant_id', 'ref_code', list(assistant_id) FROM exam_treatment
    UNION ALL SELECT 'history_status', 'animal_id', 'animal', list(animal_id) FROM history_status
    UNION ALL SELECT 'history_status', 'operation_primary_id', 'txn_visit', list(operation_primary_id)
              FROM history_status
    UNION ALL SELECT 'history_status', 'stage_id', 'ref_code', list(stage_id) FROM history_status
    UNION ALL SELECT 'history_location', 'animal_id', 'animal', list(animal_id) FROM history_location
    UNION ALL SELECT 'history_location', 'location_id', 'ref_locations', list(location_id) FROM history_location
), known (target, id) AS (
    SELECT 'animal', animal_id FROM animal
    UNION ALL SELECT 'txn_visit', in_primary_key FROM txn_visit
    UNION ALL SELECT 'ref_locations', location_id FROM ref_locations
    UNION ALL SELECT 'ref_code', code_id FROM ref_code
), orphans AS (
    SELECT table_name, column_name, count(*) - count(id) AS nulls, count(id) AS uses, count(DISTINCT id) AS n
    FROM (SELECT table_name, column_name, target, unnest(ids) AS id FROM links) ANTI JOIN known USING (target, id)
    GROUP BY ALL
)
SELECT table_name, column_name, coalesce(len(ids), 0) AS row_count, coalesce(o.nulls, 0) AS null_rows,
       coalesce(o.uses, 0) AS orphan_rows, coalesce(o.n, 0) AS orphan_values
FROM links LEFT JOIN orphans o USING (table_name, column_name)
