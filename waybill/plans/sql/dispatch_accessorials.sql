-- Dispatch-level charges per rate-owning location and charge name, week ending 2017-11-04.
WITH cur AS (
    SELECT * FROM dispatches
    QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at DESC) = 1
),
ch AS (SELECT DISTINCT ON (charge_id) * FROM accessorial_charges WHERE dispatch_id IS NOT NULL)
SELECT min(b.location) AS location, min(c.charge_type) AS name,
       CAST(sum(c.client_rate) AS DECIMAL(29,4)) AS amount
FROM ch c
JOIN cur d ON d.dispatch_id = c.dispatch_id
JOIN branches b ON b.branch_id = c.rate_branch_id
WHERE d.instance_id = 11 AND d.date_key BETWEEN '20171029' AND '20171104'
GROUP BY lower(rtrim(b.location)), lower(rtrim(c.charge_type))
