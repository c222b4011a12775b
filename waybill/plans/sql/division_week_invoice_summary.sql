-- Invoiced amounts of 2017 per week and division of the branch that earns them.
WITH weeks AS (
    SELECT strftime(CAST(d AS DATE), '%Y%m%d') AS we, strftime(CAST(d AS DATE) - 6, '%Y%m%d') AS ws
    FROM generate_series(TIMESTAMP '2017-01-07', TIMESTAMP '2017-12-30', INTERVAL 7 DAY) g(d)
),
cur AS (
    SELECT d.*, w.we FROM (
        SELECT * FROM dispatches
        QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at DESC) = 1) d
    JOIN weeks w ON d.date_key BETWEEN w.ws AND w.we
),
ch AS (
    SELECT DISTINCT ON (charge_id) * FROM accessorial_charges
    WHERE lower(rtrim(charge_type)) IN ('custom quote', 'off day loading', 'guarantees',
                                        'transfer/dock delay 1 hour', 'stops over $3000')
),
st AS (SELECT DISTINCT ON (stop_id) * FROM dispatch_stops),
source AS (
    SELECT d.we, tr.branch_id, 1 AS n, d.client_total AS subtotal, NULL AS extra,
           d.client_guarantee AS guarantee, NULL AS adjustment
    FROM cur d JOIN trucks tr ON lower(rtrim(tr.truck_name)) = lower(rtrim(d.service_unit_name))
    WHERE d.instance_id = 11
    UNION ALL
    SELECT d.we, c.rate_branch_id, 0, NULL, c.client_rate, NULL, NULL
    FROM ch c JOIN cur d ON d.dispatch_id = c.dispatch_id WHERE d.instance_id = 11
    UNION ALL
    SELECT d.we, c.rate_branch_id, 0, NULL, c.client_rate, NULL, NULL
    FROM ch c JOIN st s ON s.stop_id = c.stop_id JOIN cur d ON d.dispatch_id = s.dispatch_id
    WHERE c.charge_type_id = 63
    UNION ALL
    SELECT w.we, a.branch_id, 0, NULL, NULL, NULL, a.client_amount
    FROM billing_adjustments a JOIN weeks w ON a.date_key = w.we
    WHERE a.is_invoiced AND a.type_id IN (1, 2, 3, 4)
),
names AS (SELECT division_id, min(division_name) AS division_name FROM branches GROUP BY 1)
SELECT s.we AS week_end, b.division_id, any_value(n.division_name) AS division_name,
       CAST(sum(s.n) AS BIGINT) AS n_dispatches,
       CAST(sum(subtotal) AS DECIMAL(29,4)) AS subtotal,
       CAST(sum(extra) AS DECIMAL(29,4)) AS extra_charges,
       CAST(sum(guarantee) AS DECIMAL(29,4)) AS guarantees,
       CAST(sum(adjustment) AS DECIMAL(29,4)) AS adjustments
FROM source s JOIN branches b ON b.branch_id = s.branch_id
JOIN names n ON n.division_id IS NOT DISTINCT FROM b.division_id
GROUP BY 1, 2
