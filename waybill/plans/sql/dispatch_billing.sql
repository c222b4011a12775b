-- Per-dispatch billing detail for the week ending 2017-11-04 on all branches.
WITH cur AS (
    SELECT * FROM dispatches
    QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at DESC) = 1
),
bands AS (
    SELECT d.dispatch_id, min(b.division_name) AS division_name, min(b.location) AS location,
           bz.business_code, d.miles,
           CAST(sum(CASE WHEN d.miles >= 0 AND d.miles < 201 THEN 1 END) AS BIGINT) AS band_0_201,
           CAST(sum(CASE WHEN d.miles >= 201 AND d.miles < 251 THEN 1 END) AS BIGINT) AS band_201_251,
           CAST(sum(CASE WHEN d.miles >= 251 AND d.miles < 301 THEN 1 END) AS BIGINT) AS band_251_301,
           CAST(sum(CASE WHEN d.miles >= 301 THEN 1 END) AS BIGINT) AS quote
    FROM cur d
    JOIN trucks tr ON lower(rtrim(tr.truck_name)) = lower(rtrim(d.service_unit_name))
    JOIN branches b ON b.branch_id = tr.branch_id
    JOIN businesses bz ON bz.uid = d.business_uid
    WHERE d.date_key BETWEEN '20171029' AND '20171104'
      AND b.division_id IS NOT NULL
    GROUP BY d.dispatch_id, lower(rtrim(b.division_name)), lower(rtrim(b.location)),
             bz.business_code, d.miles
),
failed AS (
    SELECT d.dispatch_id, count(*) AS n_failed
    FROM (SELECT DISTINCT ON (stop_id) * FROM dispatch_stops) s
    JOIN cur d ON d.dispatch_id = s.dispatch_id
    JOIN trucks tr ON lower(rtrim(tr.truck_name)) = lower(rtrim(d.service_unit_name))
    JOIN branches b ON b.branch_id = tr.branch_id
    WHERE s.not_delivery_reason IN (3, 7) AND d.date_key BETWEEN '20171029' AND '20171104'
    GROUP BY d.dispatch_id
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
SELECT '20171104' AS WeekendDate, m.division_name AS Name, m.location AS Location,
       m.dispatch_id AS Id, m.business_code AS BusinessId, m.miles AS Miles,
       m.band_0_201 AS Band_0_201, m.band_201_251 AS Band_201_251,
       m.band_251_301 AS Band_251_301, m.quote AS Quote,
       f.n_failed AS NotDeliveryReason, x.delayed_30 AS Delayed_30, x.delayed_60 AS Delayed_60
FROM bands m
LEFT JOIN failed f ON f.dispatch_id = m.dispatch_id
LEFT JOIN delays x ON x.dispatch_id = m.dispatch_id
