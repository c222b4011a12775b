-- Current ledger of postings per (reference, dealer): newest posting, a reversal winning ties.
WITH r AS (
    SELECT rtrim(transaction_ref) AS transaction_ref, rtrim(dealer_number) AS dealer_number,
           rtrim(reversal_indicator) AS reversal_indicator, posted_at,
           row_number() OVER (
               PARTITION BY rtrim(transaction_ref), rtrim(dealer_number)
               ORDER BY posted_at DESC, coalesce(rtrim(reversal_indicator) = 'R', false) DESC,
                        rtrim(reversal_indicator) DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY rtrim(transaction_ref), rtrim(dealer_number)) AS n
    FROM posted_payments WHERE transaction_ref IS NOT NULL
)
SELECT transaction_ref, dealer_number, reversal_indicator, posted_at AS last_posted_at,
       n AS n_postings
FROM r WHERE rn = 1
