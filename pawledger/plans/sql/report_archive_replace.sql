-- uses: history_months
WITH snapshots AS (
    SELECT *, CASE WHEN month_start >= DATE '2025-07-01' THEN 2 ELSE 1 END AS revision
    FROM history_months WHERE year(month_start) >= 2024
), archived AS (
    SELECT s.month_start, e.animal_id
    FROM snapshots s JOIN exam_condition e ON year(e.date_time_diagnosed) = year(s.month_start)
    WHERE e.date_time_diagnosed::DATE <= s.month_end AND (s.revision = 2 OR e.date_created::DATE <= s.month_end)
)
SELECT month_start AS archive_month, strftime(month_start, '%Y/%B') AS folder,
       strftime(month_start, 'diagnoses_%Y_%m') AS snapshot_name, revision, count(animal_id) AS row_count,
       count(DISTINCT animal_id) AS animals
FROM snapshots LEFT JOIN archived USING (month_start)
GROUP BY ALL
