-- Valid payment rows once each: id set, borrower not blank, real yyyyMMdd date, three decimal texts.
SELECT DISTINCT * FROM payment_txns
WHERE transaction_id IS NOT NULL
  AND hps_number IS NOT NULL AND trim(hps_number) <> ''
  AND regexp_full_match(tr_date, '[0-9]{8}') AND try_strptime(tr_date, '%Y%m%d') IS NOT NULL
  AND regexp_full_match(trim(tr_amt), '-?[0-9]+(\.[0-9]+)?')
  AND regexp_full_match(trim(ap_int), '-?[0-9]+(\.[0-9]+)?')
  AND regexp_full_match(trim(ap_cur), '-?[0-9]+(\.[0-9]+)?')
