-- Rows and money per upload batch and payment type.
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
),
posted AS (
    SELECT DISTINCT transaction_id FROM payment_txns
    WHERE CAST(transaction_id AS VARCHAR) IN (
        SELECT lower(rtrim(transaction_ref)) FROM posted_payments
        WHERE lower(rtrim(dealer_number)) = '27506' AND rtrim(reversal_indicator) = ''
          AND lower(rtrim(transaction_ref)) <> 'na')
),
pending AS (
    SELECT p.*, a.account_number
    FROM payment_txns p
    JOIN account_refs a ON lower(rtrim(a.hps)) = lower(rtrim(p.hps_number))
    WHERE p.transaction_id IN (SELECT transaction_id FROM unamb)
      AND p.transaction_id NOT IN (SELECT transaction_id FROM posted)
),
records AS (
    SELECT account_number AS AccountNumber,
           left(tr_date, 4) || '-' || substring(tr_date, 5, 2) || '-' || right(tr_date, 2) AS TRDATE,
           CAST(NULL AS INTEGER) AS IsReversal,
           CAST(abs((CASE WHEN regexp_full_match(trim(ap_int), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ap_int) AS DECIMAL(18,0)) END) + (CASE WHEN regexp_full_match(trim(ap_cur), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ap_cur) AS DECIMAL(18,0)) END)) AS DECIMAL(19,0)) AS Amount,
           transaction_id AS Reference, 'BLANK' AS Comment, 'BLANK' AS Deposit,
           CASE WHEN lower(rtrim(tr_code)) IN ('st', 'rt') AND (CASE WHEN regexp_full_match(trim(tr_amt), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(tr_amt) AS DECIMAL(18,0)) END) > 0 THEN 'PRNDRADJ'
                WHEN lower(rtrim(tr_code)) IN ('st', 'rt') AND (CASE WHEN regexp_full_match(trim(tr_amt), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(tr_amt) AS DECIMAL(18,0)) END) < 0 THEN 'PRNCRADJ'
                ELSE 'PAYMENT' END AS PaymentType,
           CASE WHEN lower(rtrim(tr_code)) IN ('st', 'rt') AND (CASE WHEN regexp_full_match(trim(tr_amt), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(tr_amt) AS DECIMAL(18,0)) END) > 0 THEN 'PRINCIPAL DEBIT ADJ'
                WHEN lower(rtrim(tr_code)) IN ('st', 'rt') AND (CASE WHEN regexp_full_match(trim(tr_amt), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(tr_amt) AS DECIMAL(18,0)) END) < 0 THEN 'PRINCIPAL CREDIT ADJ'
                ELSE 'PAYMENT RECEIVED' END AS PayeeInfo,
           rtrim(hps_number) AS hps_sort, loaded_at
    FROM pending
),
batched AS (
    SELECT AccountNumber, TRDATE, IsReversal, Amount, Reference, Comment, Deposit,
           PaymentType, PayeeInfo,
           CAST(ntile(4) OVER (ORDER BY hps_sort NULLS FIRST, Reference NULLS FIRST,
                               AccountNumber NULLS FIRST, loaded_at NULLS FIRST) AS INTEGER) AS Batch
    FROM records
)
SELECT Batch, PaymentType, count(*) AS n_rows, count(Amount) AS n_amounts,
       CAST(sum(Amount) AS DECIMAL(29,0)) AS amount, count(DISTINCT AccountNumber) AS n_accounts
FROM batched GROUP BY 1, 2
