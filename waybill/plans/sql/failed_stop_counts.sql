-- Refused / not-at-home stops per dispatch of the week ending 2017-11-04 on all branches.
WITH cur AS (
    SELECT * FROM dispatches
    QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at DESC) = 1
),
failed AS (
    SELECT d.dispatch_id, count(*) AS n_failed
    FROM (SELECT DISTINCT ON (stop_id) * FROM dispatch_stops) s
    JOIN cur d ON d.dispatch_id = s.dispatch_id
    JOIN trucks tr ON lower(rtrim(tr.truck_name)) = lower(rtrim(d.service_unit_name))
    JOIN branches b ON b.branch_id = tr.branch_id
    WHERE s.not_delivery_reason IN (3, 7) AND d.date_key BETWEEN '20171029' AND '20171104'
    GROUP BY d.dispatch_id
)
SELECT * FROM failed
