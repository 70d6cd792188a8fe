WITH sums AS (
    SELECT run, date, department, round_even(sum(amount), 2) AS value
    FROM run_lines WHERE entity = 'salesorder' AND date IS NOT NULL GROUP BY ALL
),
paired AS (
    SELECT date, department, min(run) AS first_run, max(run) AS last_run,
           max(value) FILTER (run = 1) AS earlier, max(value) FILTER (run = 2) AS later
    FROM sums GROUP BY ALL
)
SELECT date, department,
       CASE WHEN first_run = 2 THEN 'inserted' WHEN last_run = 1 THEN 'removed'
            ELSE 'changed' END AS change,
       earlier::TEXT::DOUBLE AS old_value, later::TEXT::DOUBLE AS new_value
FROM paired WHERE first_run = last_run OR earlier IS DISTINCT FROM later
