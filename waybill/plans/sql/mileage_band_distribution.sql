-- Distinct dispatches per division, week and mileage band.
WITH cur AS (
    SELECT * FROM dispatches
    QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at DESC) = 1
), dw AS (SELECT *, strftime((CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END) + CAST(6 - dayofweek((CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END)) AS INTEGER), '%Y%m%d') AS week_end FROM cur WHERE (CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END) IS NOT NULL)
SELECT b.division_id, d.week_end,
       CASE WHEN d.miles >= 0 AND d.miles < 201 THEN '0-201'
            WHEN d.miles >= 201 AND d.miles < 251 THEN '201-251'
            WHEN d.miles >= 251 AND d.miles < 301 THEN '251-301'
            WHEN d.miles >= 301 THEN 'quote' ELSE 'none' END AS band,
       count(DISTINCT d.dispatch_id) AS n_dispatches
FROM dw d JOIN trucks tr ON lower(rtrim(tr.truck_name)) = lower(rtrim(d.service_unit_name))
JOIN branches b ON b.branch_id = tr.branch_id
WHERE b.division_id IS NOT NULL
GROUP BY 1, 2, 3
