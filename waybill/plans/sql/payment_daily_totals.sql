-- Eligible payments per day text and payment type.
WITH elig AS (
    SELECT *, CAST((CASE WHEN regexp_full_match(trim(ap_int), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ap_int) AS DECIMAL(18,0)) END) + (CASE WHEN regexp_full_match(trim(ap_cur), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ap_cur) AS DECIMAL(18,0)) END) AS DECIMAL(19,0)) AS amount
    FROM payment_txns
    WHERE rtrim(tr_amt) <> '0' AND rtrim(rev) = '' AND rtrim(rev_tr_code) = ''
      AND (CASE WHEN regexp_full_match(trim(ap_int), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ap_int) AS DECIMAL(18,0)) END) + (CASE WHEN regexp_full_match(trim(ap_cur), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ap_cur) AS DECIMAL(18,0)) END) <> 0
)
SELECT tr_date, CASE WHEN lower(rtrim(tr_code)) IN ('st', 'rt') AND (CASE WHEN regexp_full_match(trim(tr_amt), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(tr_amt) AS DECIMAL(18,0)) END) > 0 THEN 'PRNDRADJ'
                WHEN lower(rtrim(tr_code)) IN ('st', 'rt') AND (CASE WHEN regexp_full_match(trim(tr_amt), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(tr_amt) AS DECIMAL(18,0)) END) < 0 THEN 'PRNCRADJ'
                ELSE 'PAYMENT' END AS payment_type, count(*) AS n_rows,
       CAST(sum(abs(amount)) AS DECIMAL(29,0)) AS amount
FROM elig GROUP BY 1, 2
