-- Billing week of each distinct dispatch day, run as of that day.
WITH days AS (SELECT DISTINCT (CASE WHEN regexp_full_match(trim(date_key), '[0-9]{8}') THEN CAST(try_strptime(trim(date_key), '%Y%m%d') AS DATE) END) AS as_of FROM dispatches WHERE (CASE WHEN regexp_full_match(trim(date_key), '[0-9]{8}') THEN CAST(try_strptime(trim(date_key), '%Y%m%d') AS DATE) END) IS NOT NULL),
b AS (SELECT as_of, as_of - CAST(dayofweek(as_of) + 1 AS INTEGER) AS week_end FROM days)
SELECT as_of, week_end - 6 AS week_start, week_end,
       strftime(week_end - 6, '%Y%m%d') AS week_start_key, strftime(week_end, '%Y%m%d') AS week_end_key
FROM b
