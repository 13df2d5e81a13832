-- uses: complication_pairs
WITH closest AS (
    SELECT exam_treatment_id, exam_condition_id, report_month, animal_id, surgery_type, surgery_date,
           complication, date_time_diagnosed::DATE AS complication_date, days_after,
           CASE WHEN surgery_type = 'Orchidectomy Intra-Ab Crytorch' THEN 'Other'
                ELSE surgery_category END AS surgery_category
    FROM complication_pairs
    WHERE (is_listed OR surgery_type = 'COHAT')
      AND complication IN (
          'Incision complications', 'Surgical complication', 'Anesthetic complication', 'Anesthetic arrest')
    QUALIFY rank() OVER (PARTITION BY report_month, animal_id, complication ORDER BY days_after) = 1
)
SELECT *, CASE WHEN count(*) OVER (PARTITION BY animal_id, complication, surgery_date) > 1 THEN 'Multiple'
               ELSE surgery_category END AS refined_category
FROM closest
