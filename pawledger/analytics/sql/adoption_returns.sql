-- uses: known_animals
WITH adopted AS (
    SELECT animal_id, record_time::DATE AS adopted_on, min(record_time) AS adopted_at
    FROM outcome_record WHERE record_type = 'Adoption' AND record_time IS NOT NULL GROUP BY ALL
), followed AS (
    SELECT a.*, (SELECT min(v.tin_date_created)::DATE FROM txn_visit v
                 WHERE v.animal_id = a.animal_id AND v.tin_date_created > a.adopted_at
                   AND v.intake_type IN ('[Return]', 'OwnerSurrender')) - adopted_on AS days_away
    FROM adopted a
)
SELECT date_trunc('month', adopted_on)::DATE AS adoption_month, species_bucket AS species, count(*) AS adoptions,
       count(*) FILTER (days_away <= 30) AS back_in_30, count(*) FILTER (days_away <= 90) AS back_in_90,
       count(*) FILTER (days_away <= 365) AS back_in_365, 100 * back_in_365 / adoptions AS return_percent
FROM followed JOIN known_animals USING (animal_id)
GROUP BY adoption_month, species_bucket
