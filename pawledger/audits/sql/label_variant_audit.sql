WITH spellings (field_name, spelling) AS (
    SELECT 'intake_type', intake_type FROM txn_visit
    UNION ALL SELECT 'outcome_type', outcome_type FROM txn_visit
    UNION ALL SELECT 'medication', medication FROM exam_treatment
    UNION ALL SELECT 'condition', label FROM exam_condition JOIN ref_code ON code_id = condition_id
    UNION ALL SELECT 'location', location FROM history_location JOIN ref_locations USING (location_id)
), counted AS (
    SELECT field_name, spelling, lower(trim(spelling, ' ')) AS folded, count(*) AS row_count
    FROM spellings WHERE spelling IS NOT NULL GROUP BY ALL
)
SELECT *, first_value(spelling) OVER (PARTITION BY field_name, folded ORDER BY row_count DESC, spelling)
          AS usual_spelling
FROM counted
QUALIFY count(*) OVER (PARTITION BY field_name, folded) > 1
