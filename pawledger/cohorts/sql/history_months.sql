-- The months of 2019 through 2025, with their first and last day.
SELECT m::DATE AS month_start, last_day(m::DATE) AS month_end
FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) AS t(m)
