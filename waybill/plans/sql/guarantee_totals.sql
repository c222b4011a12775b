-- Guarantee totals per truck-branch location, week ending 2017-11-04, instance 11.
WITH cur AS (
    SELECT * FROM dispatches
    QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at DESC) = 1
)
SELECT min(b.location) AS location, 'Guarantees' AS name,
       CAST(sum(d.client_guarantee) AS DECIMAL(29,4)) AS amount
FROM cur d
JOIN trucks tr ON lower(rtrim(tr.truck_name)) = lower(rtrim(d.service_unit_name))
JOIN branches b ON b.branch_id = tr.branch_id
WHERE d.instance_id = 11 AND d.date_key BETWEEN '20171029' AND '20171104'
GROUP BY lower(rtrim(b.location))
