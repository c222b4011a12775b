-- Per contractor and week of 2017: billed dispatch totals against settled lines.
WITH h AS (
WITH weeks AS (
    SELECT strftime(CAST(d AS DATE), '%Y%m%d') AS we, strftime(CAST(d AS DATE) - 6, '%Y%m%d') AS ws,
           month(CAST(d AS DATE)) AS m
    FROM generate_series(TIMESTAMP '2017-01-07', TIMESTAMP '2017-12-30', INTERVAL 7 DAY) g(d)
),
comp AS (
    SELECT * FROM driver_compensation
    QUALIFY row_number() OVER (PARTITION BY business_uid, week_end ORDER BY issued_at DESC) = 1
),
cb AS (
    SELECT c.*, b.business_code FROM comp c JOIN businesses b ON b.uid = c.business_uid
    WHERE c.week_end IN (SELECT we FROM weeks)
),
cl AS (
    SELECT week_end AS we, business_code, 'Debt Payback' AS kind, payback_amount AS price FROM cb
    UNION ALL SELECT week_end, business_code, 'Vehicle Security Deposit', vehicle_deposit FROM cb
    UNION ALL SELECT week_end, business_code, 'Contractor Performance Bond', bond_deposit FROM cb
    UNION ALL SELECT week_end, business_code, 'Admin Fee', admin_fee FROM cb
    UNION ALL SELECT week_end, business_code, 'Vehicle Expense', truck_amount FROM cb
),
cur AS (
    SELECT * FROM dispatches
    QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at DESC) = 1
),
tab AS (
    SELECT w.we, bz.business_code, CAST(count(*) * 5 AS DECIMAL(19,4)) AS price
    FROM cur d
    JOIN weeks w ON d.date_key BETWEEN w.ws AND w.we
    JOIN trucks tr ON lower(rtrim(concat(tr.truck_name, CAST(tr.instance_id AS VARCHAR))))
                    = lower(rtrim(concat(d.service_unit_name, CAST(d.instance_id AS VARCHAR))))
    JOIN branches b ON b.branch_id = tr.branch_id
    JOIN businesses bz ON bz.uid = d.business_uid
    WHERE d.instance_id <> 11
    GROUP BY w.we, lower(rtrim(b.location)), bz.business_code
),
ins AS (
    SELECT w.we, i.business_code, CAST(i.weekly_amount AS DECIMAL(19,4)) AS price
    FROM (SELECT DISTINCT * FROM insurance_invoices) i JOIN weeks w ON w.m = i.month
),
lines AS (
    SELECT we, business_code, kind, price FROM cl
    UNION ALL SELECT we, business_code, 'Tablets', price FROM tab
    UNION ALL SELECT we, business_code, 'Workers Compensation', price FROM ins
)
SELECT we AS week_end,
       'WE ' || strftime(strptime(we, '%Y%m%d'), '%m/%d/%Y') AS RefNumber,
       business_code AS BusinessId,
       strftime(strptime(we, '%Y%m%d'), '%m/%d/%Y') AS Transaction_Date,
       'Settlements - ' || kind AS Description,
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
),
cur AS (
    SELECT * FROM dispatches
    QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at DESC) = 1
),
weeks AS (
    SELECT strftime(CAST(d AS DATE), '%Y%m%d') AS we, strftime(CAST(d AS DATE) - 6, '%Y%m%d') AS ws
    FROM generate_series(TIMESTAMP '2017-01-07', TIMESTAMP '2017-12-30', INTERVAL 7 DAY) g(d)
),
bu AS (
    SELECT d.business_uid, w.we, sum(d.client_total) AS billed
    FROM cur d JOIN weeks w ON d.date_key BETWEEN w.ws AND w.we
    WHERE d.business_uid IN (SELECT uid FROM businesses)
    GROUP BY 1, 2
),
su AS (
    SELECT b.uid AS business_uid, s.week_end AS we, s.settled
    FROM (SELECT BusinessId, week_end, sum(Price) AS settled FROM h
          WHERE BusinessId IS NOT NULL GROUP BY 1, 2) s
    JOIN businesses b ON b.business_code = s.BusinessId
),
keys AS (SELECT business_uid, we FROM bu UNION SELECT business_uid, we FROM su)
SELECT k.business_uid, k.we AS week_end,
       CAST(coalesce(bu.billed, 0) AS DECIMAL(29,4)) AS billed,
       CAST(coalesce(su.settled, 0) AS DECIMAL(29,4)) AS settled,
       CAST(coalesce(bu.billed, 0) - coalesce(su.settled, 0) AS DECIMAL(29,4)) AS margin
FROM keys k
LEFT JOIN bu ON bu.business_uid = k.business_uid AND bu.we = k.we
LEFT JOIN su ON su.business_uid = k.business_uid AND su.we = k.we
