-- uses: history_months
SELECT month_start AS report_month, medication AS surgery_type,
       count(*) FILTER (done >= month_start - INTERVAL 12 MONTH AND done < month_start::TIMESTAMP) AS trailing_12,
       count(*) FILTER (year(done) = year(month_start) AND done <= month_end::TIMESTAMP) AS year_to_date,
       count(*) FILTER (year(done) = year(month_start)) AS whole_year
FROM history_months, (
    SELECT medication, status_date_time AS done FROM exam_treatment
    WHERE done IS NOT NULL AND medication IN (SELECT label FROM ref_code WHERE kind = 'surgery'))
GROUP BY month_start, medication
