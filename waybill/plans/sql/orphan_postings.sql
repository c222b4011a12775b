-- Postings whose reference is NULL, NA or names no transaction id.
SELECT * FROM (
    SELECT p.transaction_ref, p.dealer_number, p.reversal_indicator, p.posted_at,
           CASE WHEN p.transaction_ref IS NULL THEN 'null_ref'
                WHEN lower(rtrim(p.transaction_ref)) = 'na' THEN 'na_ref'
                WHEN lower(rtrim(p.transaction_ref)) NOT IN (
                    SELECT CAST(transaction_id AS VARCHAR) FROM payment_txns) THEN 'no_transaction'
           END AS reason
    FROM posted_payments p
) WHERE reason IS NOT NULL
