-- Account versions valid on 2018-06-30 (bounds inclusive; a NULL end never matches).
SELECT data_actual_date, data_actual_end_date, account_rk, account_number, char_type, currency_rk, currency_code
FROM md_account_d
WHERE DATE '2018-06-30' BETWEEN data_actual_date AND data_actual_end_date
