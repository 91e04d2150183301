-- References to accounts and currencies that no parent row holds (dates ignored, NULLs pass).
WITH refs AS (
    SELECT 'ft_posting_f.credit_account_rk' AS child, credit_account_rk AS v, 'account' AS parent FROM ft_posting_f
    UNION ALL SELECT 'ft_posting_f.debet_account_rk', debet_account_rk, 'account' FROM ft_posting_f
    UNION ALL SELECT 'ft_balance_f.account_rk', account_rk, 'account' FROM ft_balance_f
    UNION ALL SELECT 'ft_balance_f.currency_rk', currency_rk, 'currency' FROM ft_balance_f
    UNION ALL SELECT 'md_account_d.currency_rk', currency_rk, 'currency' FROM md_account_d
    UNION ALL SELECT 'md_exchange_rate_d.currency_rk', currency_rk, 'currency' FROM md_exchange_rate_d
)
SELECT child, CAST(v AS BIGINT) AS missing_value, CAST(count(*) AS BIGINT) AS rows
FROM refs
WHERE v IS NOT NULL
  AND NOT (
      (parent = 'account' AND v IN (SELECT account_rk FROM md_account_d))
   OR (parent = 'currency' AND v IN (SELECT currency_rk FROM md_currency_d))
  )
GROUP BY child, v
