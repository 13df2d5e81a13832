-- uses: history_months, surgery_waits
WITH waits AS (
    SELECT w.*, a.name FROM surgery_waits w JOIN animal a USING (animal_id)
    WHERE report_month BETWEEN DATE '2025-01-01' AND DATE '2025-09-01'
), cells AS (
    SELECT month_start AS report_month, surgery_category, species
    FROM history_months, (SELECT DISTINCT surgery_category FROM waits), (SELECT DISTINCT species FROM waits)
    WHERE month_start BETWEEN DATE '2025-01-01' AND DATE '2025-09-01'
)
SELECT report_month, surgery_category, species, animal_id, name, medication, intake_type, intake_time,
       intake_age, stage, stage_time, coalesce(surgery_time::DATE, report_month) AS surgery_date, wait_days,
       CASE surgery_category WHEN 'Spay' THEN 8 WHEN 'Neuter' THEN 7 ELSE 14 END AS goal_days,
       coalesce(wait_days < 10, false)::INT AS lt_10,
       coalesce(wait_days BETWEEN 10 AND 20, false)::INT AS from_10_to_20,
       coalesce(wait_days > 20, false)::INT AS gt_20
FROM cells LEFT JOIN waits USING (report_month, surgery_category, species)
