-- uses: disease_series_cells, infection_cases, infection_population
WITH counted AS (
    SELECT disease, report_month, species, coalesce(sick.n, 0) AS infected, coalesce(at_risk.n, 0) AS healthy
    FROM disease_series_cells
    LEFT JOIN (SELECT disease, report_month, species, count(*) AS n FROM infection_cases GROUP BY ALL) sick
         USING (disease, report_month, species)
    LEFT JOIN (SELECT disease, report_month, species, count(*) AS n FROM infection_population GROUP BY ALL) at_risk
         USING (disease, report_month, species)
)
SELECT *, 100 * infected / nullif(healthy, 0) AS infection_percent,
       CASE WHEN report_month >= DATE '2019-12-01'
            THEN 100 * sum(infected) OVER twelve / nullif(sum(healthy) OVER twelve, 0) END AS rolling_percent,
       infected - lag(infected, 12) OVER (PARTITION BY disease, species ORDER BY report_month) AS infected_change
FROM counted
WINDOW twelve AS (PARTITION BY disease, species ORDER BY report_month ROWS 11 PRECEDING)
