-- Invoiced adjustments of known types dated 2017-11-04, per location of division 5.
SELECT min(b.location) AS location, CAST(sum(a.client_amount) AS DECIMAL(29,4)) AS amount
FROM billing_adjustments a
JOIN branches b ON b.branch_id = a.branch_id
WHERE a.date_key = '20171104' AND a.is_invoiced AND a.type_id IN (1, 2, 3, 4)
  AND b.division_id = 5
GROUP BY lower(rtrim(b.location))
