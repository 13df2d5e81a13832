WITH pieces AS (
    -- A piece is a stretch of anything but commas, and of commas that a space follows.
    SELECT line_id, animal_code, unnest(regexp_extract_all(master_problems, '(?:[^,]|, )+')) AS piece
    FROM clinic_animal WHERE animal_code IS NOT NULL
), listed AS (
    SELECT *, count(*) OVER (PARTITION BY line_id) AS problems
    FROM (SELECT DISTINCT line_id, animal_code, lower(trim(piece, ' ')) AS problem FROM pieces WHERE problem <> '')
)
SELECT problem, count(*) AS line_count, count(*) FILTER (problems = 1) AS sole_line_count,
       count(DISTINCT animal_code) AS patients
FROM listed
GROUP BY problem
