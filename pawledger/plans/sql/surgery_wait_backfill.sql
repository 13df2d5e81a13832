-- uses: history_months, surgery_waits
SELECT c.month_start AS archive_month, c.surgery_category, count(w.wait_days) AS surgeries,
       coalesce(sum(w.wait_days), 0)::BIGINT AS total_wait_days, count(*) FILTER (w.wait_days > 20) AS over_20_days
FROM (SELECT month_start, unnest(['Spay', 'Neuter', 'Dental']) AS surgery_category FROM history_months) c
LEFT JOIN surgery_waits w
  ON w.surgery_category = c.surgery_category AND year(w.report_month) = year(c.month_start)
 AND w.report_month <= c.month_start
GROUP BY ALL
