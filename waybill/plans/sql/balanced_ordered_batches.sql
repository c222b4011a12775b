-- Every payment row in four ordered batches by borrower (trailing blanks removed), id, load time.
SELECT transaction_id, loaded_at,
       CAST(ntile(4) OVER (ORDER BY rtrim(hps_number) NULLS FIRST, transaction_id NULLS FIRST,
                           loaded_at NULLS FIRST) AS INTEGER) AS batch
FROM payment_txns
