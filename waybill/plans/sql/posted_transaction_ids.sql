-- Transaction ids posted for dealer 27506, unreversed, reference not NA.
WITH posted AS (
    SELECT DISTINCT transaction_id FROM payment_txns
    WHERE CAST(transaction_id AS VARCHAR) IN (
        SELECT lower(rtrim(transaction_ref)) FROM posted_payments
        WHERE lower(rtrim(dealer_number)) = '27506' AND rtrim(reversal_indicator) = ''
          AND lower(rtrim(transaction_ref)) <> 'na')
)
SELECT * FROM posted
