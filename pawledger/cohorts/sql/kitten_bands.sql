-- The age band of each age from 0 through 20 weeks.
SELECT weeks,
       CASE WHEN weeks <= 2 THEN '0-2 wks' WHEN weeks <= 6 THEN '3-6 wks'
            WHEN weeks <= 12 THEN '7-12 wks' ELSE '13-20 wks' END AS age_group
FROM generate_series(0, 20) AS t(weeks)
