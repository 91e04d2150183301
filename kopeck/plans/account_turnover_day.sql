-- Daily account turnover in roubles, for 2018-01-31.
-- Each posting gives a credit and a debit leg; a leg is valued with every
-- account version and rate valid on its date (rate 1 when none), then
-- summed per day and account and rounded half away from zero.
WITH legs AS (
    SELECT oper_date, credit_account_rk AS account_rk, 'C' AS side, credit_amount AS amount
    FROM ft_posting_f WHERE oper_date = DATE '2018-01-31'
    UNION ALL
    SELECT oper_date, debet_account_rk AS account_rk, 'D' AS side, debet_amount AS amount
    FROM ft_posting_f WHERE oper_date = DATE '2018-01-31'
),
terms AS (
    SELECT l.oper_date, l.account_rk, l.side,
           CAST(l.amount AS DECIMAL(19,2)) * coalesce(r.reduced_cource, CAST(1 AS DECIMAL(14,8))) AS rub
    FROM legs l
    LEFT JOIN md_account_d a
      ON a.account_rk = l.account_rk
     AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    LEFT JOIN md_exchange_rate_d r
      ON r.currency_rk = a.currency_rk
     AND l.oper_date BETWEEN r.data_actual_date AND r.data_actual_end_date
),
sums AS (
    SELECT oper_date, account_rk,
           sum(CASE WHEN side = 'C' THEN rub END) AS cre,
           sum(CASE WHEN side = 'D' THEN rub END) AS deb
    FROM terms GROUP BY oper_date, account_rk
)
SELECT oper_date,
       account_rk,
       CAST(round(cre, -2) * 0.001 AS DECIMAL(23,8)) AS cre_amt_t_rub,
       CAST(round(cre, 2) AS DECIMAL(23,8)) AS cre_amt_rub,
       CAST(round(deb, -2) * 0.001 AS DECIMAL(23,8)) AS deb_amt_t_rub,
       CAST(round(deb, 2) AS DECIMAL(23,8)) AS deb_amt_rub
FROM sums
