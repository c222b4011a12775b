-- Dispatches, billed total, failed stops and dock delays per truck branch and week.
WITH cur AS (
    SELECT * FROM dispatches
    QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at DESC) = 1
), dw AS (SELECT *, strftime((CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END) + CAST(6 - dayofweek((CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END)) AS INTEGER), '%Y%m%d') AS week_end FROM cur WHERE (CASE WHEN regexp_full_match(date_key, '[0-9]{8}') THEN CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END) IS NOT NULL), st AS (SELECT DISTINCT ON (stop_id) * FROM dispatch_stops), ch AS (SELECT DISTINCT ON (charge_id) * FROM accessorial_charges), pairs AS (
    SELECT DISTINCT d.dispatch_id, tr.branch_id, d.week_end, d.client_total
    FROM dw d JOIN trucks tr ON lower(rtrim(tr.truck_name)) = lower(rtrim(d.service_unit_name)) WHERE tr.branch_id IS NOT NULL
),
f AS (SELECT dispatch_id, count(*) AS n FROM st WHERE not_delivery_reason IS NOT NULL GROUP BY 1),
x AS (
    SELECT dispatch_id, count(*) AS n FROM ch
    WHERE dispatch_id IS NOT NULL AND charge_type_id IN (53, 54) GROUP BY 1
)
SELECT p.branch_id, p.week_end, count(*) AS n_dispatches,
       CAST(sum(p.client_total) AS DECIMAL(29,4)) AS billed,
       coalesce(sum(f.n), 0) AS n_failed_stops, coalesce(sum(x.n), 0) AS n_dock_delays
FROM pairs p LEFT JOIN f ON f.dispatch_id = p.dispatch_id LEFT JOIN x ON x.dispatch_id = p.dispatch_id
GROUP BY 1, 2
