-- One row per disease, month of 2019 through 2025, and species.
-- uses: history_months
SELECT *, unnest(['Cat', 'Dog']) AS species
FROM (SELECT unnest(['uri', 'ringworm', 'parvo', 'diarrhea']) AS disease, month_start AS report_month
      FROM history_months)
