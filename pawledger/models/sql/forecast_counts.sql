-- The intakes of the forecast year and of the year before it.
-- uses: monthly_intake_outcome_flow
SELECT species, report_month AS forecast_month, transfers_in + strays + returned + surrenders AS actual_intakes,
       lag(transfers_in + strays + returned + surrenders, 12) OVER (PARTITION BY species ORDER BY report_month)
           AS last_year_intakes
FROM monthly_intake_outcome_flow
WHERE species IN ('Cat', 'Dog')
QUALIFY year(report_month) = 2025
