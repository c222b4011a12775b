-- Truck-branch location totals of instance-11 dispatches in the week ending 2017-11-04.
WITH cur AS (
    SELECT * FROM dispatches
    QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at DESC) = 1
)
SELECT min(b.location) AS location,
       CAST(sum(d.client_total) AS DECIMAL(29,4)) AS subtotal,
       count(d.dispatch_id) AS n_dispatches
FROM cur d
JOIN trucks tr ON lower(rtrim(tr.truck_name)) = lower(rtrim(d.service_unit_name))
JOIN branches b ON b.branch_id = tr.branch_id
WHERE d.instance_id = 11 AND d.date_key BETWEEN '20171029' AND '20171104'
GROUP BY lower(rtrim(b.location))
