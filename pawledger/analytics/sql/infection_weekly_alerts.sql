-- uses: disease_diagnoses
WITH weeks AS (
    SELECT unnest(['uri', 'ringworm', 'parvo', 'diarrhea']) AS disease, w::DATE AS week_start
    FROM generate_series(TIMESTAMP '2018-11-11', TIMESTAMP '2025-12-28', INTERVAL 7 DAY) AS t(w)
), counted AS (
    SELECT w.disease, w.week_start, count(DISTINCT d.animal_id) AS animals
    FROM weeks w
    LEFT JOIN disease_diagnoses d
      ON d.disease = w.disease AND d.date_time_diagnosed::DATE - dayofweek(d.date_time_diagnosed)::INT = w.week_start
    GROUP BY ALL
), compared AS (
    SELECT *, avg(animals) OVER baseline AS baseline_mean, stddev_samp(animals) OVER baseline AS baseline_sd
    FROM counted
    WINDOW baseline AS (PARTITION BY disease ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
-- The margin keeps rounding errors from raising an alert for a week that lies exactly on its threshold.
SELECT *, animals >= 3 AND animals > baseline_mean + 2 * baseline_sd + 1e-9 AS alert
FROM compared
WHERE week_start >= DATE '2019-01-06'
