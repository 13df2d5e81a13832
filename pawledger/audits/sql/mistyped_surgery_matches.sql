WITH catalogue AS (
    SELECT label, lower(trim(label, ' ')) AS entry
    FROM (SELECT label FROM ref_code WHERE kind = 'surgery' UNION SELECT 'COHAT')
), unmatched AS (
    SELECT medication, count(*) AS row_count, count(DISTINCT animal_id) AS animals
    FROM exam_treatment
    WHERE medication NOT IN (SELECT label FROM catalogue)
    GROUP BY ALL
), distances AS (
    -- DuckDB counts edits in bytes. Surgeries have ASCII names, so one byte can stand for any other character.
    SELECT medication, label, entry, levenshtein(
               regexp_replace(lower(trim(split_part(medication, ':', 1), ' ')), '[^\x00-\x7F]', chr(1), 'g'), entry
           ) AS distance
    FROM unmatched, catalogue
), best AS (
    SELECT medication, first(label ORDER BY distance, label) AS nearest_surgery, min(distance)::INT AS edit_distance
    FROM distances
    WHERE 3 * distance <= length(entry)
    GROUP BY ALL
)
SELECT * FROM unmatched LEFT JOIN best USING (medication)
