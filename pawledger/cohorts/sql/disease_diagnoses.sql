-- Diagnoses of the four reported diseases.
SELECT e.*, d.*
FROM exam_condition e
JOIN ref_code c ON c.code_id = e.condition_id
JOIN (VALUES
    ('uri', 4, 'Kennel cough'),
    ('uri', 4, 'URI, feline'),
    ('ringworm', 8, 'Ringworm, confirmed'),
    ('parvo', 4, 'Parvovirus, canine'),
    ('parvo', 4, 'Parvovirus, feline, suspected'),
    ('parvo', 4, 'Parvovirus, feline, confirmed'),
    ('parvo', 4, 'Panleukopenia, feline, suspected'),
    ('parvo', 4, 'Panleukopenia, feline, confirmed'),
    ('diarrhea', 2, 'Diarrhea'),
    ('diarrhea', 2, 'Diarrhea, acute, nonspecific'),
    ('diarrhea', 2, 'Diarrhea and vomiting, acute, nonspecific')
) AS d(disease, incubation_days, condition) ON d.condition = c.label
