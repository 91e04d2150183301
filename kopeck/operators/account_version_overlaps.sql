-- Each account version compared with the next one: overlaps and gaps, with their length in days.
WITH paired AS (
    SELECT account_rk, data_actual_date, data_actual_end_date,
           lead(data_actual_date) OVER (PARTITION BY account_rk ORDER BY data_actual_date) AS next_date
    FROM md_account_d
)
SELECT account_rk, data_actual_date, next_date,
       CASE WHEN next_date <= data_actual_end_date THEN 'overlap' ELSE 'gap' END AS issue,
       CAST(CASE WHEN next_date <= data_actual_end_date THEN data_actual_end_date - next_date + 1
                 ELSE next_date - data_actual_end_date - 1 END AS INTEGER) AS days
FROM paired
WHERE next_date IS NOT NULL
  AND (next_date <= data_actual_end_date OR next_date > data_actual_end_date + 1)
