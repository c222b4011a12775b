-- Tablet fees per location and contractor for routes outside instance 11, week ending 2017-11-04.
WITH cur AS (
    SELECT * FROM dispatches
    QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at DESC) = 1
),
tab AS (
    SELECT min(b.location) AS location, bz.business_code, count(*) AS n_routes,
           CAST(count(*) * 5 AS DECIMAL(19,4)) AS price
    FROM cur d
    JOIN trucks tr ON lower(rtrim(concat(tr.truck_name, CAST(tr.instance_id AS VARCHAR))))
                    = lower(rtrim(concat(d.service_unit_name, CAST(d.instance_id AS VARCHAR))))
    JOIN branches b ON b.branch_id = tr.branch_id
    JOIN businesses bz ON bz.uid = d.business_uid
    WHERE d.date_key BETWEEN '20171029' AND '20171104' AND d.instance_id <> 11
    GROUP BY lower(rtrim(b.location)), bz.business_code
)
SELECT * FROM tab
