-- Concatenated payment keys produced by two or more distinct triples.
WITH elig AS (
    SELECT *, CAST((CASE WHEN regexp_full_match(trim(ap_int), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ap_int) AS DECIMAL(18,0)) END) + (CASE WHEN regexp_full_match(trim(ap_cur), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ap_cur) AS DECIMAL(18,0)) END) AS DECIMAL(19,0)) AS amount
    FROM payment_txns
    WHERE rtrim(tr_amt) <> '0' AND rtrim(rev) = '' AND rtrim(rev_tr_code) = ''
      AND (CASE WHEN regexp_full_match(trim(ap_int), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ap_int) AS DECIMAL(18,0)) END) + (CASE WHEN regexp_full_match(trim(ap_cur), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ap_cur) AS DECIMAL(18,0)) END) <> 0
),
tri AS (
    SELECT tr_date, hps_number, tr_amt, count(*) AS n FROM elig
    WHERE tr_date IS NOT NULL AND hps_number IS NOT NULL AND tr_amt IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT tr_date || hps_number || tr_amt AS key, count(*) AS n_triples, sum(n) AS n_rows
FROM tri GROUP BY 1 HAVING count(*) >= 2
