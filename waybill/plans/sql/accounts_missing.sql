-- Borrower numbers (trailing blanks removed) with no account reference.
SELECT rtrim(hps_number) AS hps_number, count(*) AS n_rows,
       CAST(sum((CASE WHEN regexp_full_match(trim(ap_int), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ap_int) AS DECIMAL(18,0)) END) + (CASE WHEN regexp_full_match(trim(ap_cur), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ap_cur) AS DECIMAL(18,0)) END)) AS DECIMAL(29,0)) AS total_amount
FROM payment_txns
WHERE hps_number IS NOT NULL
  AND lower(rtrim(hps_number)) NOT IN (SELECT lower(rtrim(hps)) FROM account_refs WHERE hps IS NOT NULL)
GROUP BY rtrim(hps_number)
