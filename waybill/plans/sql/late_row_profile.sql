-- Rows per lateness bucket (whole days from the business day to arrival), per source.
WITH l AS (
    SELECT 'payment_txns' AS source, CAST(floor((epoch_us(loaded_at) - epoch_us(CAST((CASE WHEN regexp_full_match(tr_date, '[0-9]{8}') THEN CAST(try_strptime(tr_date, '%Y%m%d') AS DATE) END) AS TIMESTAMP))) / 86400000000) AS INTEGER) AS days FROM payment_txns WHERE (CASE WHEN regexp_full_match(tr_date, '[0-9]{8}') THEN CAST(try_strptime(tr_date, '%Y%m%d') AS DATE) END) IS NOT NULL
    UNION ALL
    SELECT 'dispatches' AS source, CAST(floor((epoch_us(updated_at) - epoch_us(CAST((CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END) AS TIMESTAMP))) / 86400000000) AS INTEGER) AS days FROM dispatches WHERE (CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END) IS NOT NULL
)
SELECT source,
       CASE WHEN days >= 30 THEN '30+' WHEN days >= 7 THEN '7-29' WHEN days >= 2 THEN '2-6'
            ELSE '0-1' END AS bucket,
       count(*) AS n_rows, max(days) AS max_days_late
FROM l GROUP BY 1, 2
