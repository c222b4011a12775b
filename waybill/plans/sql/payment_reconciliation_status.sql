-- One reconciliation status per transaction id.
WITH elig AS (
    SELECT *, CAST((CASE WHEN regexp_full_match(trim(ap_int), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ap_int) AS DECIMAL(18,0)) END) + (CASE WHEN regexp_full_match(trim(ap_cur), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ap_cur) AS DECIMAL(18,0)) END) AS DECIMAL(19,0)) AS amount
    FROM payment_txns
    WHERE rtrim(tr_amt) <> '0' AND rtrim(rev) = '' AND rtrim(rev_tr_code) = ''
      AND (CASE WHEN regexp_full_match(trim(ap_int), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ap_int) AS DECIMAL(18,0)) END) + (CASE WHEN regexp_full_match(trim(ap_cur), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ap_cur) AS DECIMAL(18,0)) END) <> 0
),
dups AS (
    SELECT tr_date || hps_number || tr_amt AS key FROM elig
    WHERE tr_date || hps_number || tr_amt IS NOT NULL GROUP BY 1 HAVING count(*) > 1
),
unamb AS (
    SELECT transaction_id FROM elig
    WHERE tr_date || hps_number || tr_amt IS NULL
       OR tr_date || hps_number || tr_amt NOT IN (SELECT key FROM dups)
),
posted AS (
    SELECT DISTINCT transaction_id FROM payment_txns
    WHERE CAST(transaction_id AS VARCHAR) IN (
        SELECT lower(rtrim(transaction_ref)) FROM posted_payments WHERE lower(rtrim(dealer_number)) = '27506' AND rtrim(reversal_indicator) = '' AND lower(rtrim(transaction_ref)) <> 'na')
),
acct AS (
    SELECT DISTINCT p.transaction_id FROM payment_txns p
    JOIN account_refs a ON lower(rtrim(a.hps)) = lower(rtrim(p.hps_number))
),
ids AS (SELECT transaction_id, count(*) AS n_rows FROM payment_txns GROUP BY 1)
SELECT i.transaction_id,
       CASE WHEN i.transaction_id IN (SELECT transaction_id FROM posted) THEN 'posted'
            WHEN i.transaction_id NOT IN (SELECT transaction_id FROM elig) THEN 'ineligible'
            WHEN i.transaction_id NOT IN (SELECT transaction_id FROM unamb) THEN 'ambiguous'
            WHEN i.transaction_id NOT IN (SELECT transaction_id FROM acct) THEN 'no_account'
            ELSE 'pending' END AS status,
       i.n_rows
FROM ids i
