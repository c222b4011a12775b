-- Rows written by the weekly run of 2017-11-08: billing and invoice for the week ending
-- 2017-11-04, settlement one week behind (ending 2017-10-28).
SELECT 'dispatch_billing' AS report, '20171104' AS week_end,
       (SELECT count(*) FROM (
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
       )) AS n_rows
UNION ALL
SELECT 'location_invoice', '20171104', (SELECT count(*) FROM (
WITH cur AS (
    SELECT * FROM dispatches
    QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at DESC) = 1
),
ch AS (SELECT DISTINCT ON (charge_id) * FROM accessorial_charges),
st AS (SELECT DISTINCT ON (stop_id) * FROM dispatch_stops),
sub AS (
    SELECT lower(rtrim(b.location)) AS k, min(b.location) AS location,
           sum(d.client_total) AS subtotal, count(d.dispatch_id) AS n,
           sum(d.client_guarantee) AS g
    FROM cur d
    JOIN trucks tr ON lower(rtrim(tr.truck_name)) = lower(rtrim(d.service_unit_name))
    JOIN branches b ON b.branch_id = tr.branch_id
    WHERE d.instance_id = 11 AND d.date_key BETWEEN '20171029' AND '20171104'
    GROUP BY 1
),
acc AS (
    SELECT lower(rtrim(b.location)) AS k, lower(rtrim(c.charge_type)) AS nm, sum(c.client_rate) AS amount
    FROM ch c
    JOIN cur d ON d.dispatch_id = c.dispatch_id
    JOIN branches b ON b.branch_id = c.rate_branch_id
    WHERE c.dispatch_id IS NOT NULL AND d.instance_id = 11
      AND d.date_key BETWEEN '20171029' AND '20171104'
    GROUP BY 1, 2
    UNION ALL
    SELECT lower(rtrim(b.location)), lower(rtrim(c.charge_type)), sum(c.client_rate)
    FROM ch c
    JOIN st s ON s.stop_id = c.stop_id
    JOIN cur d ON d.dispatch_id = s.dispatch_id
    JOIN branches b ON b.branch_id = c.rate_branch_id
    WHERE c.stop_id IS NOT NULL AND c.charge_type_id = 63 AND b.division_id = 5
      AND d.date_key BETWEEN '20171029' AND '20171104'
    GROUP BY 1, 2
    UNION ALL
    SELECT k, 'guarantees', g FROM sub
),
piv AS (
    SELECT k,
        sum(amount) FILTER (WHERE nm = 'custom quote') AS custom_quote,
        sum(amount) FILTER (WHERE nm = 'off day loading') AS off_day_loading,
        sum(amount) FILTER (WHERE nm = 'transfer/dock delay 1 hour') AS dock_1h,
        sum(amount) FILTER (WHERE nm = 'stops over $3000') AS stops_3000,
        sum(amount) FILTER (WHERE nm = 'guarantees') AS guarantees
    FROM acc WHERE k IS NOT NULL GROUP BY k
)
SELECT s.location AS Location,
       CAST(s.subtotal AS DECIMAL(29,4)) AS Delivery_Subtotal,
       s.n AS Trucks,
       CAST(p.custom_quote AS DECIMAL(29,4)) AS Custom_Quote,
       CAST(p.off_day_loading AS DECIMAL(29,4)) AS Off_Day_Loading,
       CAST(p.dock_1h AS DECIMAL(29,4)) AS Transfer_Dock_Delay_1_Hour,
       CAST(p.stops_3000 AS DECIMAL(29,4)) AS Stops_Over_3000,
       CAST(p.guarantees AS DECIMAL(29,4)) AS Guarantees
FROM sub s LEFT JOIN piv p ON p.k = s.k
       ))
UNION ALL
SELECT 'contractor_settlement', '20171028', (SELECT count(*) FROM (
WITH comp AS (
    SELECT * FROM driver_compensation
    QUALIFY row_number() OVER (PARTITION BY business_uid, week_end ORDER BY issued_at DESC) = 1
),
cl AS (
    SELECT c.business_uid, b.business_code, 'Debt Payback' AS kind, c.payback_amount AS price
    FROM comp c JOIN businesses b ON b.uid = c.business_uid WHERE c.week_end = '20171028'
    UNION ALL
    SELECT c.business_uid, b.business_code, 'Vehicle Security Deposit', c.vehicle_deposit
    FROM comp c JOIN businesses b ON b.uid = c.business_uid WHERE c.week_end = '20171028'
    UNION ALL
    SELECT c.business_uid, b.business_code, 'Contractor Performance Bond', c.bond_deposit
    FROM comp c JOIN businesses b ON b.uid = c.business_uid WHERE c.week_end = '20171028'
    UNION ALL
    SELECT c.business_uid, b.business_code, 'Admin Fee', c.admin_fee
    FROM comp c JOIN businesses b ON b.uid = c.business_uid WHERE c.week_end = '20171028'
    UNION ALL
    SELECT c.business_uid, b.business_code, 'Vehicle Expense', c.truck_amount
    FROM comp c JOIN businesses b ON b.uid = c.business_uid WHERE c.week_end = '20171028'
),
cur AS (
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
    WHERE d.date_key BETWEEN '20171022' AND '20171028' AND d.instance_id <> 11
    GROUP BY lower(rtrim(b.location)), bz.business_code
),
ins AS (
    SELECT business_code, CAST(weekly_amount AS DECIMAL(19,4)) AS price
    FROM (SELECT DISTINCT * FROM insurance_invoices WHERE month = 10)
),
lines AS (
    SELECT business_code, kind, price FROM cl
    UNION ALL SELECT business_code, 'Tablets', price FROM tab
    UNION ALL SELECT business_code, 'Workers Compensation', price FROM ins
)
SELECT 'WE 10/28/2017' AS RefNumber, business_code AS BusinessId,
       '10/28/2017' AS Transaction_Date, 'Settlements - ' || kind AS Description,
       CASE kind WHEN 'Contractor Performance Bond' THEN 'CMS - IC Exp-CPB'
                 WHEN 'Tablets' THEN 'IC Exp-Tablets'
                 WHEN 'Workers Compensation' THEN 'CMS - IC Exp-Insurance-WC'
                 ELSE kind END AS Item,
       CAST(price AS DECIMAL(19,4)) AS Price,
       CASE kind WHEN 'Contractor Performance Bond' THEN 'IC Deposits:CPB'
                 WHEN 'Admin Fee' THEN 'Administration Fee'
                 WHEN 'Tablets' THEN 'IC Receivables:Tablets'
                 WHEN 'Workers Compensation' THEN 'IC Receivables:Insurance-WC'
                 ELSE kind END AS AR_Account,
       CASE kind WHEN 'Tablets' THEN 'Corporate Office:Information Technology'
                 ELSE 'Contractor Expense Passthrough' END AS Class
FROM lines
       ))
