WITH deciding AS (
    SELECT animal_id, last_updated AS valid_from, label AS stage, status
    FROM history_status JOIN ref_code ON code_id = stage_id
    WHERE last_updated IS NOT NULL AND status IN ('A', 'I')
    QUALIFY row_number() OVER (PARTITION BY animal_id, last_updated ORDER BY status DESC, label) = 1
), starts AS (
    SELECT * FROM deciding
    QUALIFY status || stage IS DISTINCT FROM lag(status || stage) OVER (PARTITION BY animal_id ORDER BY valid_from)
)
SELECT animal_id, valid_from, lead(valid_from) OVER history AS valid_to, stage, status,
       lead(valid_from) OVER history IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY animal_id ORDER BY valid_from)
