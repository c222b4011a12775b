-- The numbered payment upload with cents, where only payments that agree in date, borrower and
-- amount one by one are ambiguous.
WITH numbers AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(ap_int), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ap_int) AS DECIMAL(18,2)) END
         + CASE WHEN regexp_full_match(trim(ap_cur), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(ap_cur) AS DECIMAL(18,2)) END AS paid,
           CASE WHEN lower(rtrim(tr_code)) IN ('st', 'rt') AND regexp_full_match(trim(tr_amt), '-?[0-9]+(\.[0-9]+)?')
                THEN coalesce(sign(TRY_CAST(trim(tr_amt) AS DECIMAL(18,0))), 0) ELSE 0 END AS adjusted
    FROM payment_txns
),
eligible AS (
    SELECT * FROM numbers
    WHERE rtrim(tr_amt) <> '0' AND rtrim(rev) = '' AND rtrim(rev_tr_code) = '' AND paid <> 0
),
single AS (
    SELECT transaction_id FROM eligible
    QUALIFY tr_date IS NULL OR hps_number IS NULL OR tr_amt IS NULL
         OR count(*) OVER (PARTITION BY tr_date, hps_number, tr_amt) = 1
),
posted AS (
    SELECT lower(rtrim(transaction_ref)) AS ref FROM posted_payments
    WHERE lower(rtrim(dealer_number)) = '27506' AND rtrim(reversal_indicator) = ''
      AND lower(rtrim(transaction_ref)) <> 'na'
)
SELECT a.account_number AS AccountNumber,
       left(tr_date, 4) || '-' || substring(tr_date, 5, 2) || '-' || right(tr_date, 2) AS TRDATE,
       CAST(NULL AS INTEGER) AS IsReversal,
       CAST(abs(paid) AS DECIMAL(19,2)) AS Amount,
       transaction_id AS Reference, 'BLANK' AS Comment, 'BLANK' AS Deposit,
       CASE adjusted WHEN 1 THEN 'PRNDRADJ' WHEN -1 THEN 'PRNCRADJ' ELSE 'PAYMENT' END AS PaymentType,
       CASE adjusted WHEN 1 THEN 'PRINCIPAL DEBIT ADJ' WHEN -1 THEN 'PRINCIPAL CREDIT ADJ'
            ELSE 'PAYMENT RECEIVED' END AS PayeeInfo,
       CAST(ntile(4) OVER (ORDER BY rtrim(hps_number) NULLS FIRST, transaction_id NULLS FIRST,
                           a.account_number NULLS FIRST, loaded_at NULLS FIRST) AS INTEGER) AS Batch
FROM numbers p
JOIN account_refs a ON lower(rtrim(a.hps)) = lower(rtrim(p.hps_number))
WHERE transaction_id IN (SELECT transaction_id FROM single)
  AND CAST(transaction_id AS VARCHAR) NOT IN (SELECT ref FROM posted WHERE ref IS NOT NULL)
