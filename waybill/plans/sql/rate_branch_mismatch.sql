-- Charges billed under a rate of a branch that none of the dispatch's trucks belongs to.
WITH cur AS (
    SELECT * FROM dispatches
    QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at DESC) = 1
), ch AS (SELECT DISTINCT ON (charge_id) * FROM accessorial_charges), st AS (SELECT DISTINCT ON (stop_id) * FROM dispatch_stops), own AS (
    SELECT c.*, CASE WHEN c.dispatch_id IS NOT NULL THEN c.dispatch_id ELSE s.dispatch_id END AS owner
    FROM ch c LEFT JOIN st s ON s.stop_id = c.stop_id
),
m AS (
    SELECT o.charge_id, o.charge_level, o.owner, o.rate_branch_id, o.client_rate,
           bool_or(coalesce(tr.branch_id = o.rate_branch_id, false)) AS matches
    FROM own o JOIN cur d ON d.dispatch_id = o.owner
    JOIN trucks tr ON lower(rtrim(tr.truck_name)) = lower(rtrim(d.service_unit_name))
    GROUP BY 1, 2, 3, 4, 5
)
SELECT charge_id, charge_level, owner AS dispatch_id, rate_branch_id, client_rate
FROM m WHERE NOT matches
