-- uses: known_animals, shelter_intakes, history_months
WITH movements AS (
    SELECT date_trunc('month', tin_date_created)::DATE AS report_month, species_bucket AS species,
           intake_type AS kind
    FROM shelter_intakes JOIN known_animals USING (animal_id)
    UNION ALL
    SELECT date_trunc('month', tout_date_created)::DATE, species_bucket,
           CASE WHEN outcome_type IN ('Adoption', 'ReturnToOwner', 'TransferOut') THEN 'live'
                WHEN outcome_type IN ('Died', 'PreEuthanasia') THEN 'death' ELSE 'other' END
    FROM shelter_intakes JOIN known_animals USING (animal_id)
)
SELECT report_month, species, count(*) FILTER (kind = 'TransferIn') AS transfers_in,
       count(*) FILTER (kind = 'Stray') AS strays, count(*) FILTER (kind = '[Return]') AS returned,
       count(*) FILTER (kind = 'OwnerSurrender') AS surrenders, count(*) FILTER (kind = 'live') AS live_releases,
       count(*) FILTER (kind = 'death') AS deaths, count(*) FILTER (kind = 'other') AS other_outcomes,
       100 * live_releases / nullif(live_releases + deaths, 0) AS live_release_percent
FROM (SELECT month_start AS report_month, unnest(['Cat', 'Dog', 'Special Species']) AS species FROM history_months)
LEFT JOIN movements USING (report_month, species)
GROUP BY report_month, species
