-- Ids not in dealer 27506's reference list, under null-aware NOT IN.
SELECT DISTINCT transaction_id FROM payment_txns
WHERE CAST(transaction_id AS VARCHAR) NOT IN (
    SELECT lower(rtrim(transaction_ref)) FROM posted_payments
    WHERE lower(rtrim(dealer_number)) = '27506')
