-- Stops and failures per truck branch and week.
WITH cur AS (
    SELECT * FROM dispatches
    QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at DESC) = 1
), dw AS (SELECT *, strftime((CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END) + CAST(6 - dayofweek((CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END)) AS INTEGER), '%Y%m%d') AS week_end FROM cur WHERE (CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END) IS NOT NULL), st AS (SELECT DISTINCT ON (stop_id) * FROM dispatch_stops), pairs AS (
    SELECT DISTINCT d.dispatch_id, tr.branch_id, d.week_end, d.client_total
    FROM dw d JOIN trucks tr ON lower(rtrim(tr.truck_name)) = lower(rtrim(d.service_unit_name)) WHERE tr.branch_id IS NOT NULL
)
SELECT p.branch_id, p.week_end, count(*) AS n_stops, count(s.not_delivery_reason) AS n_failed,
       count(*) FILTER (WHERE s.not_delivery_reason = 3) AS n_refused,
       count(*) FILTER (WHERE s.not_delivery_reason = 7) AS n_not_home,
       CAST(count(s.not_delivery_reason) AS DOUBLE) / count(*) AS fail_rate
FROM st s JOIN pairs p ON p.dispatch_id = s.dispatch_id
GROUP BY 1, 2
