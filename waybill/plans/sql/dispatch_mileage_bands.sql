-- Mileage band counts per dispatch of the week ending 2017-11-04 on all branches.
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
)
SELECT * FROM bands
