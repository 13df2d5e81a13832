WITH rules AS (
    SELECT unnest([false, true]) AS folds
), listed AS (
    SELECT 'intake' AS list, unnest(['TransferIn', 'Stray', '[Return]', 'OwnerSurrender']) AS text, NULL AS incubation
    UNION ALL SELECT 'surgery', label, NULL FROM ref_code WHERE kind = 'surgery'
    UNION ALL SELECT 'species', unnest(['Cat', 'Dog']), NULL
    UNION ALL SELECT 'condition', 'Ringworm, confirmed', 8
    UNION ALL SELECT 'condition', unnest([
        'Diarrhea', 'Diarrhea, acute, nonspecific', 'Diarrhea and vomiting, acute, nonspecific']), 2
    UNION ALL SELECT 'condition', unnest([
        'Kennel cough', 'URI, feline', 'Parvovirus, canine', 'Parvovirus, feline, suspected',
        'Parvovirus, feline, confirmed', 'Panleukopenia, feline, suspected', 'Panleukopenia, feline, confirmed']), 4
), forms AS (
    -- Every text that occurs, and the form in which each rule compares it.
    SELECT folds, text, if(folds, lower(rtrim(text, ' ')), text) AS form
    FROM rules, (
        SELECT text FROM listed UNION SELECT intake_type FROM txn_visit
        UNION SELECT medication FROM exam_treatment UNION SELECT label FROM ref_code)
), matches AS (
    SELECT typed.folds, l.list, typed.text, typed.form, min(l.text) AS label, min(l.incubation) AS incubation
    FROM listed l JOIN forms known USING (text) JOIN forms typed USING (folds, form)
    GROUP BY ALL
), intakes AS (
    SELECT m.folds, m.form, m.label, v.animal_id, v.tin_date_created AS time
    FROM txn_visit v JOIN matches m ON m.list = 'intake' AND m.text = v.intake_type
), cases AS (
    SELECT i.folds, e.animal_id, date_trunc('month', e.date_created) AS time, c.label AS condition,
           arg_max(i.label, i.form) AS source
    FROM exam_condition e
    JOIN intakes i USING (animal_id)
    JOIN animal a USING (animal_id)
    JOIN ref_code species ON species.code_id = a.species_id
    JOIN matches s ON s.list = 'species' AND s.text = species.label AND s.folds = i.folds
    JOIN ref_code diagnosis ON diagnosis.code_id = e.condition_id
    JOIN matches c ON c.list = 'condition' AND c.text = diagnosis.label AND c.folds = i.folds
    WHERE a.date_of_birth IS NOT NULL AND e.date_created::DATE - i.time::DATE BETWEEN c.incubation AND 365
      AND e.date_created <= last_day(e.date_created)::TIMESTAMP
    GROUP BY 1, 2, 3, 4
), counted AS (
    SELECT 'intakes' AS figure, folds, time, label FROM intakes
    UNION ALL SELECT 'cases', folds, time, condition FROM cases
    UNION ALL SELECT 'case_sources', folds, time, source FROM cases
    UNION ALL SELECT 'surgeries', folds, status_date_time, label
    FROM exam_treatment JOIN matches ON list = 'surgery' AND text = medication
)
SELECT figure, date_trunc('month', time)::DATE AS report_month, label, count(*) FILTER (NOT folds) AS exact_count,
       count(*) FILTER (folds) AS database_count, database_count - exact_count AS difference
FROM counted
WHERE time IS NOT NULL
GROUP BY 1, 2, 3
