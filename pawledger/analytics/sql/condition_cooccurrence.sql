WITH found AS (
    SELECT DISTINCT animal_id, label FROM exam_condition JOIN ref_code ON code_id = condition_id
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY label) AS animals FROM found
), pairs AS (
    SELECT a.label AS condition_a, b.label AS condition_b, count(*) AS animals_both, a.animals AS animals_a,
           b.animals AS animals_b
    FROM counted a JOIN counted b ON a.animal_id = b.animal_id AND a.label < b.label
    GROUP BY ALL
)
SELECT *, animals_both * (SELECT count(DISTINCT animal_id) FROM found) / (animals_a * animals_b) AS lift,
       animals_both / (animals_a + animals_b - animals_both) AS jaccard
FROM pairs
