-- uses: surgery_waits
WITH RECURSIVE monthly AS (
    SELECT report_month, surgery_category, species, count(*) AS surgeries, goal_days,
           avg(wait_days) AS mean_wait_days, 100 * avg((wait_days <= goal_days)::INT) AS within_goal_percent
    FROM surgery_waits GROUP BY ALL
), runs AS (
    SELECT report_month, surgery_category, species, (mean_wait_days > goal_days)::INT AS missed FROM monthly
    UNION ALL
    SELECT m.report_month, surgery_category, species, r.missed + 1
    FROM runs r JOIN monthly m USING (surgery_category, species)
    WHERE r.missed > 0 AND m.mean_wait_days > m.goal_days AND m.report_month = last_day(r.report_month) + 1
)
SELECT m.*, max(r.missed) AS months_missed_in_a_row
FROM monthly m JOIN runs r USING (report_month, surgery_category, species)
GROUP BY ALL
