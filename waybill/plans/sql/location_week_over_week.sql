-- Each location's weekly delivery subtotal against the same location seven days earlier.
WITH h AS (
WITH cur AS (
    SELECT * FROM dispatches
    QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at DESC) = 1
),
weeks AS (
    SELECT strftime(CAST(d AS DATE), '%Y%m%d') AS we, strftime(CAST(d AS DATE) - 6, '%Y%m%d') AS ws
    FROM generate_series(TIMESTAMP '2017-01-07', TIMESTAMP '2017-12-30', INTERVAL 7 DAY) g(d)
),
wd AS (SELECT d.*, w.we FROM cur d JOIN weeks w ON d.date_key BETWEEN w.ws AND w.we),
ch AS (SELECT DISTINCT ON (charge_id) * FROM accessorial_charges),
st AS (SELECT DISTINCT ON (stop_id) * FROM dispatch_stops),
sub AS (
    SELECT d.we, lower(rtrim(b.location)) AS k, min(b.location) AS location,
           sum(d.client_total) AS subtotal, count(d.dispatch_id) AS n, sum(d.client_guarantee) AS g
    FROM wd d
    JOIN trucks tr ON lower(rtrim(tr.truck_name)) = lower(rtrim(d.service_unit_name))
    JOIN branches b ON b.branch_id = tr.branch_id
    WHERE d.instance_id = 11
    GROUP BY 1, 2
),
acc AS (
    SELECT d.we, lower(rtrim(b.location)) AS k, lower(rtrim(c.charge_type)) AS nm,
           sum(c.client_rate) AS amount
    FROM ch c
    JOIN wd d ON d.dispatch_id = c.dispatch_id
    JOIN branches b ON b.branch_id = c.rate_branch_id
    WHERE c.dispatch_id IS NOT NULL AND d.instance_id = 11
    GROUP BY 1, 2, 3
    UNION ALL
    SELECT d.we, lower(rtrim(b.location)), lower(rtrim(c.charge_type)), sum(c.client_rate)
    FROM ch c
    JOIN st s ON s.stop_id = c.stop_id
    JOIN wd d ON d.dispatch_id = s.dispatch_id
    JOIN branches b ON b.branch_id = c.rate_branch_id
    WHERE c.stop_id IS NOT NULL AND c.charge_type_id = 63 AND b.division_id = 5
    GROUP BY 1, 2, 3
    UNION ALL
    SELECT we, k, 'guarantees', g FROM sub
),
piv AS (
    SELECT we, k,
        sum(amount) FILTER (WHERE nm = 'custom quote') AS custom_quote,
        sum(amount) FILTER (WHERE nm = 'off day loading') AS off_day_loading,
        sum(amount) FILTER (WHERE nm = 'transfer/dock delay 1 hour') AS dock_1h,
        sum(amount) FILTER (WHERE nm = 'stops over $3000') AS stops_3000,
        sum(amount) FILTER (WHERE nm = 'guarantees') AS guarantees
    FROM acc WHERE k IS NOT NULL GROUP BY we, k
)
SELECT s.we AS week_end, s.location AS Location,
       CAST(s.subtotal AS DECIMAL(29,4)) AS Delivery_Subtotal,
       s.n AS Trucks,
       CAST(p.custom_quote AS DECIMAL(29,4)) AS Custom_Quote,
       CAST(p.off_day_loading AS DECIMAL(29,4)) AS Off_Day_Loading,
       CAST(p.dock_1h AS DECIMAL(29,4)) AS Transfer_Dock_Delay_1_Hour,
       CAST(p.stops_3000 AS DECIMAL(29,4)) AS Stops_Over_3000,
       CAST(p.guarantees AS DECIMAL(29,4)) AS Guarantees
FROM sub s LEFT JOIN piv p ON p.we = s.we AND p.k = s.k
)
SELECT cur.Location AS location, cur.week_end, cur.Delivery_Subtotal AS subtotal,
       prev.Delivery_Subtotal AS prev_subtotal,
       CAST(cur.Delivery_Subtotal - prev.Delivery_Subtotal AS DECIMAL(29,4)) AS change,
       CASE WHEN prev.Delivery_Subtotal <> 0
            THEN CAST(cur.Delivery_Subtotal - prev.Delivery_Subtotal AS DOUBLE)
                 / CAST(prev.Delivery_Subtotal AS DOUBLE) END AS pct_change
FROM h cur
LEFT JOIN h prev
  ON lower(rtrim(prev.Location)) IS NOT DISTINCT FROM lower(rtrim(cur.Location))
 AND prev.week_end = strftime(strptime(cur.week_end, '%Y%m%d') - INTERVAL 7 DAY, '%Y%m%d')
