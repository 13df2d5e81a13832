-- uses: shelter_intakes
WITH peaks AS (
    SELECT date_trunc('month', tin_date_created)::DATE AS peak_month, count(*) AS intakes
    FROM shelter_intakes
    WHERE tin_date_created IS NOT NULL
    GROUP BY peak_month
    QUALIFY row_number() OVER (PARTITION BY year(peak_month) ORDER BY intakes DESC, peak_month) = 1
), done AS (
    SELECT p.*, t.*, coalesce(s.label, 'Unknown') AS site, t.status_date_time::DATE AS day,
           t.medication IN (SELECT label FROM ref_code WHERE kind = 'surgery') AS is_surgery,
           count(*) OVER (PARTITION BY site, day) AS on_that_day
    FROM exam_treatment t
    JOIN peaks p ON p.peak_month = date_trunc('month', t.status_date_time)
    LEFT JOIN ref_code s ON s.code_id = t.site_id
)
SELECT peak_month, site, intakes, count(*) AS treatments, count(*) FILTER (is_surgery) AS surgeries,
       count(DISTINCT animal_id) AS animals, count(DISTINCT performed_by) AS staff,
       first(day ORDER BY on_that_day DESC, day) AS busiest_day
FROM done
GROUP BY ALL
