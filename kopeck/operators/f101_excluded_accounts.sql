-- Account versions valid on 2018-01-01 that Form 101 leaves out: no ledger row, or no currency row.
WITH acc AS (
    SELECT account_rk, data_actual_date, currency_rk, substr(account_number, 1, 5) AS num_sc
    FROM md_account_d WHERE DATE '2018-01-01' BETWEEN data_actual_date AND data_actual_end_date
),
led AS (
    SELECT DISTINCT CAST(ledger_account AS VARCHAR) AS num_sc
    FROM md_ledger_account_s WHERE DATE '2018-01-01' BETWEEN start_date AND end_date
),
cur AS (
    SELECT DISTINCT currency_rk FROM md_currency_d WHERE DATE '2018-01-01' BETWEEN data_actual_date AND data_actual_end_date
)
SELECT account_rk, data_actual_date, num_sc,
       CASE WHEN num_sc NOT IN (SELECT num_sc FROM led) THEN 'no_ledger' ELSE 'no_currency' END AS reason
FROM acc
WHERE num_sc NOT IN (SELECT num_sc FROM led)
   OR currency_rk NOT IN (SELECT currency_rk FROM cur)
