WITH stages AS (
    SELECT animal_id, last_updated, min(label) AS stage
    FROM history_status JOIN ref_code ON code_id = stage_id WHERE last_updated IS NOT NULL GROUP BY ALL
), spells AS (
    SELECT * FROM stages
    QUALIFY stage IS DISTINCT FROM lag(stage) OVER (PARTITION BY animal_id ORDER BY last_updated)
), steps AS (
    SELECT animal_id, stage AS from_stage, lead(stage) OVER history AS to_stage,
           lead(last_updated::DATE) OVER history - last_updated::DATE AS days
    FROM spells
    WINDOW history AS (PARTITION BY animal_id ORDER BY last_updated)
)
SELECT from_stage, to_stage, count(*) AS transitions, count(DISTINCT animal_id) AS animals,
       avg(days) AS mean_days, count(*) / sum(count(*)) OVER (PARTITION BY from_stage) AS probability
FROM steps
WHERE to_stage IS NOT NULL
GROUP BY from_stage, to_stage
