-- Routes, miles and billed total per contractor and week.
WITH cur AS (
    SELECT * FROM dispatches
    QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at DESC) = 1
), dw AS (SELECT *, strftime((CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END) + CAST(6 - dayofweek((CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END)) AS INTEGER), '%Y%m%d') AS week_end FROM cur WHERE (CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END) IS NOT NULL)
SELECT business_uid, week_end, count(*) AS n_routes, CAST(sum(miles) AS DECIMAL(19,1)) AS miles,
       CAST(sum(client_total) AS DECIMAL(29,4)) AS billed
FROM dw GROUP BY 1, 2
