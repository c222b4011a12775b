-- Stop-level charges of type 63 per rate-owning location in division 5, week ending 2017-11-04.
WITH cur AS (
    SELECT * FROM dispatches
    QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY updated_at DESC) = 1
),
ch AS (SELECT DISTINCT ON (charge_id) * FROM accessorial_charges WHERE stop_id IS NOT NULL),
st AS (SELECT DISTINCT ON (stop_id) * FROM dispatch_stops)
SELECT min(b.location) AS location, min(c.charge_type) AS name,
       CAST(sum(c.client_rate) AS DECIMAL(29,4)) AS amount
FROM ch c
JOIN st s ON s.stop_id = c.stop_id
JOIN cur d ON d.dispatch_id = s.dispatch_id
JOIN branches b ON b.branch_id = c.rate_branch_id
WHERE c.charge_type_id = 63 AND b.division_id = 5
  AND d.date_key BETWEEN '20171029' AND '20171104'
GROUP BY lower(rtrim(b.location)), lower(rtrim(c.charge_type))
