-- NULL, malformed, out-of-span and non-Saturday counts of every day-key column.
SELECT 'payment_txns.tr_date' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE tr_date IS NULL) AS n_null,
       count(*) FILTER (WHERE tr_date IS NOT NULL AND (CASE WHEN regexp_full_match(tr_date, '[0-9]{8}') THEN CAST(try_strptime(tr_date, '%Y%m%d') AS DATE) END) IS NULL) AS n_invalid,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(tr_date, '[0-9]{8}') THEN CAST(try_strptime(tr_date, '%Y%m%d') AS DATE) END) < DATE '2017-01-01' OR (CASE WHEN regexp_full_match(tr_date, '[0-9]{8}') THEN CAST(try_strptime(tr_date, '%Y%m%d') AS DATE) END) > DATE '2017-12-30') AS n_outside,
       0 AS n_not_saturday
FROM payment_txns
UNION ALL
SELECT 'dispatches.date_key' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE date_key IS NULL) AS n_null,
       count(*) FILTER (WHERE date_key IS NOT NULL AND (CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END) IS NULL) AS n_invalid,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END) < DATE '2017-01-01' OR (CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END) > DATE '2017-12-30') AS n_outside,
       0 AS n_not_saturday
FROM dispatches
UNION ALL
SELECT 'billing_adjustments.date_key' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE date_key IS NULL) AS n_null,
       count(*) FILTER (WHERE date_key IS NOT NULL AND (CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END) IS NULL) AS n_invalid,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END) < DATE '2017-01-01' OR (CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END) > DATE '2017-12-30') AS n_outside,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END) IS NOT NULL AND dayofweek((CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END)) <> 6) AS n_not_saturday
FROM billing_adjustments
UNION ALL
SELECT 'driver_compensation.week_end' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE week_end IS NULL) AS n_null,
       count(*) FILTER (WHERE week_end IS NOT NULL AND (CASE WHEN regexp_full_match(week_end, '[0-9]{8}') THEN CAST(try_strptime(week_end, '%Y%m%d') AS DATE) END) IS NULL) AS n_invalid,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(week_end, '[0-9]{8}') THEN CAST(try_strptime(week_end, '%Y%m%d') AS DATE) END) < DATE '2017-01-01' OR (CASE WHEN regexp_full_match(week_end, '[0-9]{8}') THEN CAST(try_strptime(week_end, '%Y%m%d') AS DATE) END) > DATE '2017-12-30') AS n_outside,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(week_end, '[0-9]{8}') THEN CAST(try_strptime(week_end, '%Y%m%d') AS DATE) END) IS NOT NULL AND dayofweek((CASE WHEN regexp_full_match(week_end, '[0-9]{8}') THEN CAST(try_strptime(week_end, '%Y%m%d') AS DATE) END)) <> 6) AS n_not_saturday
FROM driver_compensation
