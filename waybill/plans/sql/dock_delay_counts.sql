-- Dock-delay charges per dispatch of the week ending 2017-11-04 on all branches.
WITH cur AS (
    SELECT * FROM dispatches
    QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at DESC) = 1
),
delays AS (
    SELECT d.dispatch_id,
           CAST(sum(CASE WHEN c.charge_type_id = 53 THEN 1 END) AS BIGINT) AS delayed_30,
           CAST(sum(CASE WHEN c.charge_type_id = 54 THEN 1 END) AS BIGINT) AS delayed_60
    FROM (SELECT DISTINCT ON (charge_id) * FROM accessorial_charges) c
    JOIN cur d ON d.dispatch_id = c.dispatch_id
    JOIN trucks tr ON lower(rtrim(tr.truck_name)) = lower(rtrim(d.service_unit_name))
    JOIN branches b ON b.branch_id = tr.branch_id
    WHERE c.dispatch_id IS NOT NULL AND c.charge_type_id IN (53, 54)
      AND d.date_key BETWEEN '20171029' AND '20171104'
    GROUP BY d.dispatch_id
)
SELECT * FROM delays
