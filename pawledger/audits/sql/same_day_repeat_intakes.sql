SELECT in_primary_key, animal_id, tin_date_created::DATE AS intake_date,
       first_value(in_primary_key) OVER same_day AS kept_key, lag(in_primary_key) OVER same_day AS previous_key,
       (epoch_us(tin_date_created) - epoch_us(lag(tin_date_created) OVER same_day)) // 1000000
           AS seconds_after_previous,
       intake_type IS DISTINCT FROM first_value(intake_type) OVER same_day AS type_differs
FROM txn_visit
WHERE tin_date_created IS NOT NULL
WINDOW same_day AS (PARTITION BY animal_id, tin_date_created::DATE ORDER BY tin_date_created, in_primary_key)
QUALIFY previous_key IS NOT NULL
