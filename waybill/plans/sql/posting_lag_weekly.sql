-- Hours from first load to first qualifying posting, per week of loading.
WITH posted AS (
    SELECT DISTINCT transaction_id FROM payment_txns
    WHERE CAST(transaction_id AS VARCHAR) IN (
        SELECT lower(rtrim(transaction_ref)) FROM posted_payments WHERE lower(rtrim(dealer_number)) = '27506' AND rtrim(reversal_indicator) = '' AND lower(rtrim(transaction_ref)) <> 'na')
),
q AS (
    SELECT lower(rtrim(transaction_ref)) AS ref, min(posted_at) AS posted
    FROM posted_payments WHERE lower(rtrim(dealer_number)) = '27506' AND rtrim(reversal_indicator) = '' AND lower(rtrim(transaction_ref)) <> 'na' GROUP BY 1
),
l AS (
    SELECT transaction_id, min(loaded_at) AS loaded FROM payment_txns
    WHERE transaction_id IN (SELECT transaction_id FROM posted) GROUP BY 1
),
lag AS (
    SELECT CAST(l.loaded AS DATE) AS day, (epoch_us(q.posted) - epoch_us(l.loaded)) / 3.6e9 AS lag_hours
    FROM l JOIN q ON q.ref = CAST(l.transaction_id AS VARCHAR)
)
SELECT strftime(day + CAST(6 - dayofweek(day) AS INTEGER), '%Y%m%d') AS week_end,
       count(*) AS n_posted, avg(lag_hours) AS mean_lag_hours, max(lag_hours) AS max_lag_hours,
       count(*) FILTER (WHERE lag_hours < 0) AS n_negative
FROM lag GROUP BY 1
