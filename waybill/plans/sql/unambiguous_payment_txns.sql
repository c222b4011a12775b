-- Eligible rows whose key is NULL or held by that row alone.
WITH elig AS (
    SELECT *, CAST((CASE WHEN regexp_full_match(trim(ap_int), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ap_int) AS DECIMAL(18,0)) END) + (CASE WHEN regexp_full_match(trim(ap_cur), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ap_cur) AS DECIMAL(18,0)) END) AS DECIMAL(19,0)) AS amount
    FROM payment_txns
    WHERE rtrim(tr_amt) <> '0' AND rtrim(rev) = '' AND rtrim(rev_tr_code) = ''
      AND (CASE WHEN regexp_full_match(trim(ap_int), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ap_int) AS DECIMAL(18,0)) END) + (CASE WHEN regexp_full_match(trim(ap_cur), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ap_cur) AS DECIMAL(18,0)) END) <> 0
),
dups AS (
    SELECT tr_date || hps_number || tr_amt AS key, count(*) AS n_rows
    FROM elig WHERE tr_date || hps_number || tr_amt IS NOT NULL
    GROUP BY 1 HAVING count(*) > 1
),
unamb AS (
    SELECT transaction_id, hps_number, tr_date || hps_number || tr_amt AS key
    FROM elig
    WHERE tr_date || hps_number || tr_amt IS NULL
       OR tr_date || hps_number || tr_amt NOT IN (SELECT key FROM dups)
)
SELECT * FROM unamb
