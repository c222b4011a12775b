-- Contractor settlement import lines for the week ending 2017-11-04.
WITH comp AS (
    SELECT * FROM driver_compensation
    QUALIFY row_number() OVER (PARTITION BY business_uid, week_end ORDER BY issued_at DESC) = 1
),
cl AS (
    SELECT c.business_uid, b.business_code, 'Debt Payback' AS kind, c.payback_amount AS price
    FROM comp c JOIN businesses b ON b.uid = c.business_uid WHERE c.week_end = '20171104'
    UNION ALL
    SELECT c.business_uid, b.business_code, 'Vehicle Security Deposit', c.vehicle_deposit
    FROM comp c JOIN businesses b ON b.uid = c.business_uid WHERE c.week_end = '20171104'
    UNION ALL
    SELECT c.business_uid, b.business_code, 'Contractor Performance Bond', c.bond_deposit
    FROM comp c JOIN businesses b ON b.uid = c.business_uid WHERE c.week_end = '20171104'
    UNION ALL
    SELECT c.business_uid, b.business_code, 'Admin Fee', c.admin_fee
    FROM comp c JOIN businesses b ON b.uid = c.business_uid WHERE c.week_end = '20171104'
    UNION ALL
    SELECT c.business_uid, b.business_code, 'Vehicle Expense', c.truck_amount
    FROM comp c JOIN businesses b ON b.uid = c.business_uid WHERE c.week_end = '20171104'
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
    WHERE d.date_key BETWEEN '20171029' AND '20171104' AND d.instance_id <> 11
    GROUP BY lower(rtrim(b.location)), bz.business_code
),
ins AS (
    SELECT business_code, CAST(weekly_amount AS DECIMAL(19,4)) AS price
    FROM (SELECT DISTINCT * FROM insurance_invoices WHERE month = 11)
),
lines AS (
    SELECT business_code, kind, price FROM cl
    UNION ALL SELECT business_code, 'Tablets', price FROM tab
    UNION ALL SELECT business_code, 'Workers Compensation', price FROM ins
)
SELECT 'WE 11/04/2017' AS RefNumber, business_code AS BusinessId,
       '11/04/2017' AS Transaction_Date, 'Settlements - ' || kind AS Description,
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
