-- Withheld transactions with the cause and the other transactions under the same keys.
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
keyed AS (SELECT *, tr_date || hps_number || tr_amt AS key FROM elig WHERE transaction_id IS NOT NULL),
held AS (
    SELECT DISTINCT transaction_id FROM keyed
    WHERE transaction_id NOT IN (SELECT transaction_id FROM unamb WHERE transaction_id IS NOT NULL)
      AND transaction_id NOT IN (SELECT transaction_id FROM posted WHERE transaction_id IS NOT NULL)
),
twins AS (
    SELECT a.transaction_id, count(DISTINCT b.transaction_id) AS n_twins,
           count(DISTINCT b.transaction_id) FILTER (WHERE b.transaction_id IN (SELECT transaction_id FROM posted)) AS n_posted_twins,
           bool_or(a.tr_date = b.tr_date AND a.hps_number = b.hps_number AND a.tr_amt = b.tr_amt) AS same
    FROM held h JOIN keyed a USING (transaction_id)
    JOIN keyed b ON b.key = a.key AND b.transaction_id <> a.transaction_id
    GROUP BY 1
),
amounts AS (
    SELECT transaction_id, amount FROM keyed
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC NULLS LAST, amount DESC) = 1
)
SELECT h.transaction_id,
       CASE WHEN w.transaction_id IS NULL THEN 'repeated' WHEN w.same THEN 'twin' ELSE 'collision' END AS cause,
       coalesce(w.n_twins, 0) AS n_twins, coalesce(w.n_posted_twins, 0) AS n_posted_twins,
       CAST(m.amount AS DECIMAL(19,0)) AS amount
FROM held h JOIN amounts m USING (transaction_id) LEFT JOIN twins w USING (transaction_id)
